"""Groups of documents linked by a high Jaccard similarity of their word n-grams.

Documents and n-grams form a sparse matrix of zeros and ones, and its product with
itself counts the n-grams that two documents share.  Only products that can reach
the similarity are computed:

* Two sets of given sizes that are similar enough differ in at most ``k`` n-grams.
  If the columns are cut into ``k + 1`` blocks by hash, the sets agree entirely on
  one of them.  Documents that agree on no block with others are done.  The rest
  falls into families, which are multiplied on their own.
* Within a family the rows are sorted by size, and each is multiplied only with
  those whose size allows the similarity.  Pairs whose overlap stays below the
  bound that follows from their sizes are discarded at once.

A task returns no more links than it takes to hold its groups together.  Equal
sets are one row of the matrix, however many documents have them.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.llm.text_hash import mix, shingle_hashes, spaced_word_hashes
from farelens.operators.components import connected_components
from farelens.session import written
from farelens.sources.tables import table_path

NGRAM_WORDS = 3
PERCENT = 90
#: Texts of so many bytes are hashed together.
TEXT_BYTES = 1 << 22
#: Matrix entries that one task multiplies, on average.
BLOCK_ENTRIES = 1 << 20
#: Column blocks in a group, and the n-grams that make a block tell documents apart.
GROUP_BLOCKS = 32
TELLING = 3

SET = T.StructType([T.StructField("ngrams", T.BinaryType()), T.StructField("size", T.LongType()), T.StructField("blocks", T.ArrayType(T.LongType()))])


def ngram_sets(texts: pa.Array, words: int) -> Iterator[list[np.ndarray]]:
    """The distinct n-gram hashes of all texts, ascending, some texts at a time."""
    part = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64) // TEXT_BYTES
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    for a, b in zip(edges, edges[1:]):
        hashes, first = spaced_word_hashes(texts[a:b])
        yield [np.unique(shingle_hashes(hashes[i:j], words)) for i, j in zip(first, first[1:])]


def size_levels(largest: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Lower ends of size ranges such that similar sets lie in one range or in two
    next to each other, and how many n-grams at most two similar sets differ in
    if the smaller one lies in the range."""
    ends = [1]
    while ends[-1] <= largest:
        ends.append(ends[-1] * 100 // percent + 1)
    small = np.array(ends[1:]) - 1
    return np.array(ends[:-1]), (small + small * 100 // percent) * (100 - percent) // (100 + percent)


def column_blocks(sets: list[np.ndarray], percent: int) -> list[np.ndarray]:
    """For each set one hash per column block, such that any two different sets
    that are similar enough have a hash in common.

    Columns are first cut into groups.  Similar sets have at most an average share
    of their differences in some group, so blocks are counted per group.  A block
    that holds fewer than ``TELLING`` n-grams of a set would bring unrelated
    documents together and gives no hash; a set with such a block is cut again
    in another way.  Of two similar sets one has no such block in some cut, up to
    which the other takes part too, so they still meet.
    """
    telling = TELLING if percent >= 90 else 1
    sizes = np.array([len(s) for s in sets])
    lower, differences = size_levels(int(sizes.max(initial=0)), percent)
    hashes, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    everything, owner = np.concatenate([np.zeros(0, np.uint64), *sets]), np.repeat(np.arange(len(sets)), sizes)
    for back in (0, 1):  # as the smaller and as the larger set of a pair
        level = np.searchsorted(lower, sizes, "right") - 1 - back
        allowed = np.where(level >= 0, differences[np.maximum(level, 0)] if len(differences) else 0, 0)
        groups = -(-(allowed + 1) // GROUP_BLOCKS)
        blocks = allowed // groups + 1
        ends = np.cumsum(groups)
        taking = (allowed > 0)[owner]
        ngrams, of = everything[taking], owner[taking]
        group = (ends - groups)[of] + (mix(ngrams) % groups[of].astype(np.uint64)).astype(np.int64)
        text = np.repeat(np.arange(len(sets)), groups)
        name = (level[text] * 2**20 + np.arange(len(text)) - (ends - groups)[text]) * GROUP_BLOCKS
        cut = 0
        while len(ngrams):
            cut += 1
            spread = mix(ngrams + np.uint64(cut))
            cell = group * GROUP_BLOCKS + (spread % blocks[text[group]].astype(np.uint64)).astype(np.int64)
            held = np.bincount(cell, minlength=len(text) * GROUP_BLOCKS)
            sums = np.zeros(len(held), np.uint64)
            np.add.at(sums, cell, spread)
            full = np.flatnonzero(held >= telling)
            place = mix((name[full // GROUP_BLOCKS] + full % GROUP_BLOCKS).astype(np.uint64) * np.uint64(2**10) + np.uint64(cut))
            hashes.append(mix(sums[full] ^ place))
            owners.append(text[full // GROUP_BLOCKS])
            short = (held.reshape(-1, GROUP_BLOCKS) >= telling).sum(axis=1) < blocks[text]
            again = short[group]
            ngrams, group = ngrams[again], group[again]
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return np.split(np.concatenate(hashes)[order], np.searchsorted(owner[order], np.arange(1, len(sets)))) if sets else []


def _lists(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(r) for r in rows]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.uint64), *rows]).view(np.int64)))


def described(text: Column, words: int, percent: int) -> Column:
    """A text's set of n-grams: its digest (NULL if empty), size and block hashes."""

    @F.arrow_udf(SET)
    def describe(texts: pa.Array) -> pa.Array:
        digests, sizes, blocks = [], [], []
        for sets in ngram_sets(texts, words):
            digests += [blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            sizes += [len(s) for s in sets]
            blocks += column_blocks(sets, percent)
        return pa.StructArray.from_arrays([pa.array(digests, pa.binary()), pa.array(sizes, pa.int64()), _lists(blocks)], SET.names)

    return describe(text)


def similar_rows(sets: list[np.ndarray], family: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions of similar sets that connect all similar sets of a family."""
    sizes = np.array([len(s) for s in sets])
    order = np.lexsort((sizes, family))
    family, sizes = family[order], sizes[order]
    entries = np.concatenate([sets[i] for i in order]) ^ mix(np.repeat(family, sizes).astype(np.uint64))
    _, column, times = np.unique(entries, return_inverse=True, return_counts=True)
    shared = times[column] > 1  # no other row has an entry in the other columns
    ends = np.concatenate(([0], np.cumsum(shared)))[np.concatenate(([0], np.cumsum(sizes)))]
    column = column[shared]
    last = np.searchsorted(family, family, "right")
    filled = np.zeros(len(times), np.uint8)
    group, left, right = np.arange(len(sets)), [], []
    for row, (a, b) in enumerate(zip(ends, ends[1:])):
        until = row + np.searchsorted(sizes[row:last[row]], sizes[row] * 100 // percent, "right")
        if a == b or until == row + 1:
            continue
        filled[column[a:b]] = 1
        sums = np.concatenate(([0], np.cumsum(filled[column[b:ends[until]]], dtype=np.int64)))
        overlap = np.diff(sums[ends[row + 1:until + 1] - b])
        filled[column[a:b]] = 0
        met = row + 1 + np.flatnonzero((100 + percent) * overlap >= percent * (sizes[row] + sizes[row + 1:until]))
        met = met[group[met] != group[row]]
        if len(met):
            joined, first = np.unique(group[met], return_index=True)
            left.append(np.full(len(first), order[row]))
            right.append(order[met[first]])
            group[np.isin(group, joined)] = group[row]
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def _families(rows: DataFrame) -> DataFrame:
    """``node`` and ``family`` of the sets that agree with another on a block.  Nodes
    are short hashes: a clash only makes a family larger."""
    blocks = rows.select(F.explode("blocks").alias("block"), F.xxhash64("ngrams").alias("node"))
    met = blocks.groupBy("block").agg(F.min("node").alias("first"), F.max("node").alias("last")).filter("first <> last")
    pairs = blocks.join(met.select("block", "first"), "block").filter("node <> first").select("node", "first").distinct()
    return connected_components(pairs, "node", "first").withColumnRenamed("component", "family")


def _dealt(members: DataFrame) -> DataFrame:
    """Members with the tasks they go to, as ``unit`` and ``pair``: small families
    share a unit, large ones are cut into parts that meet in pairs."""
    totals = written(members.groupBy("family").agg(F.sum("size").alias("entries")), "families")
    small = totals.filter(F.col("entries") <= BLOCK_ENTRIES).agg(F.sum("entries")).first()[0] or 0
    units = -(-small // BLOCK_ENTRIES) or 1
    parts = F.ceil(F.col("entries") * 2 / BLOCK_ENTRIES).cast("int")
    own = F.pmod(F.xxhash64("ngrams", F.lit(1)), F.col("parts")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda part: part != F.col("own"))
    joined = members.join(totals.withColumn("parts", parts), "family").withColumn("own", own)
    alone = joined.filter(F.col("entries") <= BLOCK_ENTRIES).withColumns({
        "unit": F.pmod(F.xxhash64("family", F.lit(2)), F.lit(units)), "pair": F.array(F.lit(-1), F.lit(-1))})
    cut = joined.filter(F.col("entries") > BLOCK_ENTRIES).withColumn("other", F.explode(others)).withColumns({
        "unit": F.col("family"), "pair": F.array(F.least("own", "other"), F.greatest("own", "other"))}).drop("other")
    return alone.union(cut).drop("entries", "parts", "own")


def linked_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  words: int = NGRAM_WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per document: ``id_col``, ``n_shingles`` (distinct runs of ``words``
    words) and ``component_id``, the smallest id reachable over links.

    Two documents link if they share at least ``percent`` (80 to 100) per cent of
    all their n-grams.  Words stand between ASCII white space and ignore the case
    of A-Z.  A shorter text is one n-gram; a text without words, or NULL, has none
    and links with nothing.  Rows that repeat an id are all returned; a group
    without an id has a NULL ``component_id``.
    """
    if not 80 <= percent <= 100:
        raise ValueError("percent must lie between 80 and 100")
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn("key", F.unhex(F.md5("text")))
    rows = written(named.select("id", "key", described(F.col("text"), words, percent).alias("s")).select("id", "key", "s.*"), "ngram-sets")

    # One text of every set of a family is read again and multiplied.
    place = F.min(F.struct("key", F.col("id").isNull().alias("none"), "id")).alias("place")
    sets = rows.filter("ngrams is not null").groupBy("ngrams").agg(place, F.first("size").alias("size"))
    members = written(sets.join(_families(rows), F.xxhash64("ngrams") == F.col("node")).select(
        "family", "ngrams", "size", F.col("place.key").alias("of"), F.col("place.id").alias("first")), "members")

    @F.arrow_udf(T.ArrayType(T.LongType()))
    def ngrams_of(texts: pa.Array) -> pa.Array:
        return _lists([s for sets in ngram_sets(texts, words) for s in sets])

    texts = named.join(_dealt(members), (F.col("key") == F.col("of")) & F.col("id").eqNullSafe(F.col("first")))

    def multiply(table: pa.Table) -> pa.Table:
        column = table.column("entries").combine_chunks()
        flat, ends = column.values.to_numpy().view(np.uint64), column.offsets.to_numpy()
        left, right = similar_rows([flat[a:b] for a, b in zip(ends, ends[1:])], table.column("family").to_numpy(), percent)
        names = table.column("ngrams")
        return pa.table({"a": names.take(pa.array(left)), "b": names.take(pa.array(right))})

    links = texts.select("unit", "pair", "family", "ngrams", ngrams_of("text").alias("entries")).groupBy("unit", "pair").applyInArrow(
        multiply, "a binary, b binary")
    joined = written(connected_components(links, "a", "b"), "joined")
    placed = rows.select("id", "size", "ngrams").join(joined, F.col("ngrams") == F.col("node"), "left").select(
        "id", "size", F.coalesce("component", "ngrams").alias("component"))
    firsts = placed.filter("component is not null").groupBy(F.col("component").alias("of")).agg(F.min("id").alias("component_id"))
    return placed.join(firsts, F.col("component") == F.col("of"), "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
        F.when(F.col("component").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"))


def document_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its group of documents that share 90 per cent of their
    three-word n-grams."""
    return linked_groups(spark.read.parquet(table_path(base_dir, "documents")))
