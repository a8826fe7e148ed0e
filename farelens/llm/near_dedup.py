"""Near-duplicate groups of documents by weighted MinHash over thrown darts.

A document is the weighted set of its five-word shingles; a shingle that occurs
``c`` times weighs ``1 + ln c``.  Hashing throws an endless, fixed stream of
darts at every shingle's region (its weight wide), each dart with an arrival
time and one of the signature's coordinates.  Only darts that land inside the
document's weights count, and every coordinate keeps the earliest one, so two
documents agree on a coordinate with a probability equal to their weighted
Jaccard similarity.  About ``k ln k`` darts are drawn per document, whatever
its length, instead of ``k`` hashes per shingle.

Documents that agree on all coordinates of a band are candidates.  Every
candidate link is then checked exactly on the shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.llm.text_hash import mix, shingle_hashes, word_hashes
from farelens.operators.components import connected_components
from farelens.session import written
from farelens.sources.tables import table_path

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 24
ROWS_PER_BAND = 5
CROWD = 32
LONGS = T.ArrayType(T.LongType())
RARE = T.ArrayType(T.StructType([T.StructField("shingle", T.LongType()), T.StructField("before", T.DoubleType()),
                                 T.StructField("total", T.DoubleType()), T.StructField("own", T.DoubleType())]))
COUNTERS = 1 << 20

_CELL = np.uint64(0xD1342543DE82EF95)
_DART = np.uint64(0x9E3779B97F4A7C15)


def shingle_weights(words: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of a text, ascending, and their weights."""
    shingles, counts = np.unique(shingle_hashes(words, size), return_counts=True)
    return shingles, 1 + np.log(counts)


def dart_signatures(elements: np.ndarray, weights: np.ndarray, sizes: np.ndarray, k: int) -> np.ndarray:
    """Signatures (one row of ``k`` values each) of weighted sets that follow
    each other in ``elements``; ``sizes`` counts the elements of each set.

    Every coordinate holds the identity of its earliest dart inside the
    weights.  An element's region is cut into cells one unit of weight wide,
    in which one dart arrives per unit of time on average.  A set's time limit
    is set for ``k ln k + 2k`` darts; sets that leave a coordinate without a
    dart are thrown at again for twice as long.
    """
    owner = np.repeat(np.arange(len(sizes)), sizes)
    totals = np.bincount(owner, weights, len(sizes))
    cells = np.ceil(weights).astype(np.int64)
    element = np.repeat(np.arange(len(elements)), cells)
    level = np.arange(len(element)) - np.repeat(np.cumsum(cells) - cells, cells)
    keys = mix(elements[element] + level.astype(np.uint64) * _CELL)
    room, owner = weights[element] - level, owner[element]
    limits = (k * np.log(k) + 2 * k) / totals
    found = np.zeros(len(sizes) * k, np.uint64)
    while len(keys):
        best = np.full(len(sizes) * k, np.inf)
        left, clock, number = np.arange(len(keys)), np.zeros(len(keys)), np.zeros(len(keys), np.int64)
        while len(left):
            # Some darts for every cell still open, in one flat array.
            draw = np.ceil(limits[owner[left]] - clock).astype(np.int64) + 1
            ends = np.cumsum(draw)
            cell = np.repeat(np.arange(len(left)), draw)
            nth = np.arange(ends[-1]) - np.repeat(ends - draw, draw) + number[cell] + 1
            darts = mix(keys[left][cell] + nth.astype(np.uint64) * _DART)
            gaps = np.cumsum(-np.log(((darts >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53))
            before = np.concatenate(([0.0], gaps[ends[:-1] - 1]))
            times = gaps + (clock - before)[cell]
            target = left[cell]
            names = mix(darts ^ _CELL)
            hit = (times < limits[owner[target]]) & ((names >> np.uint64(40)).astype(np.float64) * 2.0**-24 < room[target])
            names, when = names[hit], times[hit]
            slot = owner[target[hit]] * k + ((names & np.uint64(0xFFFFFFFF)) % np.uint64(k)).astype(np.int64)
            np.minimum.at(best, slot, when)
            first = when == best[slot]
            found[slot[first]] = names[first]
            last = times[ends - 1]
            open_ = last < limits[owner[left]]
            left, clock, number = left[open_], last[open_], (number + draw)[open_]
        short = ~np.isfinite(best.reshape(-1, k)).all(axis=1)
        again = short[owner]
        keys, room, owner = keys[again], room[again], owner[again]
        limits = limits * 2
    return found.reshape(-1, k)


def _longs(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(r) for r in rows]))).astype(np.int32)
    flat = np.concatenate([np.zeros(0, np.uint64), *rows]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))


def band_hashes(text: Column, bands: int = BANDS, rows: int = ROWS_PER_BAND, block: int = 1 << 15) -> Column:
    """One hash per band of a text's signature; no band for a text without
    words.  Texts are signed together until they hold ``block`` shingles."""

    @F.arrow_udf(LONGS)
    def hashes(texts: pa.Array) -> pa.Array:
        words, first = word_hashes(texts)
        out = [words[:0]] * len(texts)
        sets, at, held = [], [], 0
        for i, (a, b) in enumerate(zip(first, first[1:])):
            if a < b:
                sets.append(shingle_weights(words[a:b]))
                at.append(i)
                held += b - a
            if sets and (held >= block or i == len(texts) - 1):
                signatures = dart_signatures(np.concatenate([s[0] for s in sets]), np.concatenate([s[1] for s in sets]),
                                             np.array([len(s[0]) for s in sets]), bands * rows).reshape(-1, bands, rows)
                band = np.arange(bands, dtype=np.uint64) * np.ones((len(sets), 1), np.uint64)
                for row in range(rows):
                    band = mix(band * _DART + signatures[:, :, row])
                for i, values in zip(at, band):
                    out[i] = values
                sets, at, held = [], [], 0
        return _longs(out)

    return hashes(text)


@F.arrow_udf(LONGS)
def text_shingles(texts: pa.Array) -> pa.Array:
    """All shingles of a text, sorted, repeats included."""
    words, first = word_hashes(texts)
    return _longs([np.sort(shingle_hashes(words[a:b], SHINGLE_WORDS)) for a, b in zip(first, first[1:])])


@F.arrow_udf(T.DoubleType())
def weighted_jaccard(left: pa.Array, right: pa.Array) -> pa.Array:
    """Exact weighted similarity of two texts' shingles."""

    def parts(column: pa.Array) -> list[np.ndarray]:
        flat, at = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
        return [flat[a:b] for a, b in zip(at, at[1:])]

    out = []
    for a, b in zip(parts(left), parts(right)):
        (x, n), (y, m) = np.unique(a, return_counts=True), np.unique(b, return_counts=True)
        v, w = 1 + np.log(n), 1 + np.log(m)
        _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
        shared = np.minimum(v[i], w[j]).sum()
        out.append(shared / (v.sum() + w.sum() - shared))
    return pa.array(out, pa.float64())


def _texts(wanted: DataFrame, nodes: DataFrame, rows: DataFrame) -> DataFrame:
    """``key`` and ``text`` of the wanted keys, read from one row of each."""
    firsts = wanted.join(nodes, "key").select(F.col("key").alias("wanted"), F.col("place.id").alias("first"))
    copies = rows.join(firsts, (F.col("key") == F.col("wanted")) & F.col("id").eqNullSafe(F.col("first")), "left_semi")
    return copies.dropDuplicates(["key", "id"]).select("key", "text")


def _similar(pairs: DataFrame, nodes: DataFrame, rows: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) of text keys whose texts are similar enough.  Only texts
    that occur in a pair are hashed again, one copy of each."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    shingles = written(_texts(wanted, nodes, rows).select("key", text_shingles("text").alias("shingles")), "shingles")
    return (pairs.join(shingles.toDF("a", "left"), "a").join(shingles.toDF("b", "right"), "b")
            .filter(weighted_jaccard("left", "right") >= similarity).select("a", "b"))


def _met(members: DataFrame, on: str, condition: Column | None = None) -> DataFrame:
    """Pairs of members of different groups that meet on a value of ``on``;
    ``condition`` compares the columns of ``x`` and ``y``."""
    x, y = members.alias("x"), members.alias("y")
    apart = (F.col(f"x.{on}") == F.col(f"y.{on}")) & (F.col("x.component") < F.col("y.component"))
    return x.join(y, apart if condition is None else apart & condition).select(
        F.least("x.key", "y.key").alias("a"), F.greatest("x.key", "y.key").alias("b")).distinct()


def _shingle_counts(texts: DataFrame) -> np.ndarray:
    """In about how many texts each shingle occurs, in a fixed number of counters
    that shingles share.  Tasks count on their own and only totals are shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            words, first = word_hashes(batch.column(0))
            for a, b in zip(first, first[1:]):
                np.add.at(totals, (shingle_weights(words[a:b])[0] % np.uint64(COUNTERS)).astype(np.int64), 1)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_pydict({"counter": used, "texts": totals[used]})

    schema = T.StructType([T.StructField("counter", T.LongType()), T.StructField("texts", T.LongType())])
    sums = texts.select("text").mapInArrow(count, schema).groupBy("counter").agg(F.sum("texts").alias("texts")).toArrow()
    out = np.zeros(COUNTERS, np.int32)
    out[sums["counter"].to_numpy()] = np.minimum(sums["texts"].to_numpy(), 2**31 - 1)
    return out


def _rare_shingles(members: DataFrame, nodes: DataFrame, rows: DataFrame, similarity: float) -> DataFrame:
    """Each text's rarest shingles, up to just over ``1 - similarity`` of its
    weight, as ``key, shingle, before, total, own``: the weight of the text's
    still rarer shingles, of all, and of those that no other text has.

    Texts as similar as that share at least one of them: otherwise all they
    share would weigh less than ``similarity`` of either.  That holds for any
    common order of shingles, so counters that shingles share cost no link.
    """
    texts = written(_texts(members, nodes, rows), "crowded")
    counts = _shingle_counts(texts)

    @F.arrow_udf(RARE)
    def rarest(column: pa.Array) -> pa.Array:
        words, first = word_hashes(column)
        out, sizes = [np.zeros((3, 0))], [0]
        names = [np.zeros(0, np.uint64)]
        for a, b in zip(first, first[1:]):
            shingles, weights = shingle_weights(words[a:b])
            seen = counts[(shingles % np.uint64(COUNTERS)).astype(np.int64)]
            order = np.lexsort((shingles, seen))
            before, total = np.cumsum(weights[order]) - weights[order], weights.sum()
            kept = (before <= (1 - similarity) * total + 1e-9) & (seen[order] > 1)
            names.append(shingles[order][kept])
            out.append(np.stack([before[kept], np.full(kept.sum(), total), np.full(kept.sum(), weights[seen == 1].sum())]))
            sizes.append(int(kept.sum()))
        before, total, own = np.concatenate(out, axis=1)
        flat = pa.StructArray.from_arrays([pa.array(np.concatenate(names).view(np.int64)), *map(pa.array, (before, total, own))], RARE.elementType.names)
        return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes).astype(np.int32)), flat)

    return texts.select("key", F.explode(rarest("text")).alias("s")).select("key", "s.*")


def _may_reach(similarity: float) -> Column:
    """Whether two texts whose first shared shingle this is can be similar
    enough: they share at most what comes from there on."""
    shared = F.least(F.col("x.total") - F.col("x.before"), F.col("y.total") - F.col("y.before"))
    return shared + 1e-9 >= similarity * (F.col("x.total") + F.col("y.total") - shared)


def _centres(rare: DataFrame, similarity: float) -> DataFrame:
    """Pairs of each text with the most typical text that has one of its rare
    shingles, which is the one with the least weight of its own."""
    typical = rare.groupBy("shingle").agg(F.min(F.struct((F.col("own") / F.col("total")).alias("share"), "key", "before", "total")).alias("y"))
    met = rare.alias("x").join(typical.select("shingle", "y.*").alias("y"), "shingle")
    return met.filter((F.col("x.key") != F.col("y.key")) & _may_reach(similarity)).select(
        F.least("x.key", "y.key").alias("a"), F.greatest("x.key", "y.key").alias("b")).distinct()


def _groups(rows: DataFrame, similarity: float) -> DataFrame:
    """Per distinct text: ``key``, ``place`` (its first row), and the group's
    ``component``, ``first`` place and ``size`` in rows.  Only ``component`` tells
    groups apart: unrelated texts may share an id or have none.

    No group of copies is paired out.  In every bucket all members are compared
    with its smallest, in crowded buckets also with the most typical texts that
    share a rare shingle with them.  Only members that still lie in different
    groups are then compared with each other, in crowded buckets if they share a
    rare shingle early enough, which loses no link.
    """
    place = F.struct(F.col("id").isNull().alias("none"), F.col("id").alias("id"))
    nodes = written(rows.select("key", place.alias("place"), band_hashes(F.col("text")).alias("bands")).groupBy("key").agg(
        F.min("place").alias("place"), F.count("*").alias("copies"), F.first("bands").alias("bands")), "texts")
    buckets = nodes.select("key", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.min("key").alias("leader"), F.max("key").alias("last")).filter("leader <> last")
    buckets = written(buckets.join(shared.select("bucket", "leader"), "bucket"), "buckets")

    tried = written(buckets.filter("key <> leader").select(F.col("leader").alias("a"), F.col("key").alias("b")).distinct(), "pairs")
    links = written(_similar(tried, nodes, rows, similarity), "links")
    joined = connected_components(links, "a", "b")

    def placed(members: DataFrame, groups: DataFrame) -> DataFrame:
        return members.join(groups, F.col("key") == F.col("node"), "left").withColumn("component", F.coalesce("component", "key")).drop("node")

    mixed = placed(buckets.select("bucket", "key"), joined).groupBy("bucket").agg(
        F.min("component").alias("x"), F.max("component").alias("y"), F.count("*").alias("members")).filter("x <> y")
    apart = written(buckets.select("bucket", "key").join(mixed.select("bucket", "members"), "bucket"), "apart")
    rare = written(_rare_shingles(apart.filter(F.col("members") > CROWD).select("key").distinct(), nodes, rows, similarity), "rare")
    central = written(_centres(rare, similarity).join(tried, ["a", "b"], "left_anti"), "pairs")
    tried, links = tried.union(central), links.union(written(_similar(central, nodes, rows, similarity), "links"))
    joined = written(connected_components(links, "a", "b"), "joined")

    rest = written(_met(placed(apart.filter(F.col("members") <= CROWD), joined), "bucket")
                   .union(_met(placed(rare, joined), "shingle", _may_reach(similarity))).distinct().join(tried, ["a", "b"], "left_anti"), "pairs")
    links = links.union(written(_similar(rest, nodes, rows, similarity), "links"))
    joined = connected_components(links, "a", "b")

    grouped = written(nodes.drop("bands").join(joined, F.col("key") == F.col("node"), "left").select(
        "key", "place", "copies", F.coalesce("component", "key").alias("component")), "groups")
    groups = grouped.groupBy("component").agg(F.min("place").alias("first"), F.sum("copies").alias("size"))
    return grouped.join(groups, "component").select("key", "place", "component", "first", "size")


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.unhex(F.md5(text_col)).alias("key"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: ``id_col``, ``class_id`` (the smallest id of its
    group of near copies), ``class_size`` (the group's rows) and ``class_key``,
    which differs between groups even if their documents share an id or have none.

    Equal texts always share a group, texts without words included.  Documents
    with a NULL text stand alone, without a ``class_key``.  Texts of fewer than five words are compared
    whole.  Rows that repeat an id are all returned; NULL ids sort last.
    """
    rows = _keyed(docs, id_col, text_col)
    groups = _groups(rows.filter("key is not null"), similarity).select(
        "key", F.col("first.id").alias("class_id"), F.col("size").alias("class_size"), F.lower(F.hex("component")).alias("class_key"))
    return rows.select("id", "key").join(groups, "key", "left").select(
        F.col("id").alias(id_col), F.when(F.col("class_size").isNull(), F.col("id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"), "class_key")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one row of each group of near copies, the one with the
    smallest id; rows with a NULL text all stay."""
    groups = _groups(_keyed(docs, id_col, text_col).filter("key is not null"), similarity)
    firsts = groups.filter("place = first").groupBy("component").agg(F.min(F.struct("key", "first")).alias("kept")).select(
        F.col("kept.key").alias("__key"), F.col("kept.first.id").alias("__id"))
    keyed = docs.withColumn("__text_key", F.unhex(F.md5(text_col)))
    kept = keyed.join(firsts, (F.col("__text_key") == F.col("__key")) & F.col(id_col).eqNullSafe(F.col("__id")), "left_semi")
    once = kept.dropDuplicates(["__text_key", id_col])
    return once.union(keyed.filter("__text_key is null")).drop("__text_key")


def near_duplicate_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the group of near copies it belongs to."""
    return near_duplicates(spark.read.parquet(table_path(base_dir, "documents")))
