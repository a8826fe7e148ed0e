"""Hard negatives for contrastive training: vectors of another label that score
close to, but clearly below, an anchor's best matches of its own label.

Scores are inner products of integer vectors.  A task joins its anchors by a
spanning tree with short edges and walks it from the root, whose scores are all
computed.  By the Cauchy-Schwarz inequality a candidate's score changes along an
edge by at most the edge's length times the candidate's norm, so the parent's
scores bound the child's.  Only candidates whose bounds overlap the wanted range
are scored again.

Anchors and candidates are cut into blocks, and one task takes one block of each,
which bounds its memory.  The best of all blocks are merged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.llm.integer_vectors import integer_vectors, matrix
from farelens.session import written
from farelens.sources.tables import table_path

POSITIVES = 5
NEGATIVES = 10
#: Negatives score between these percentages of the positive.
LEAST_PERCENT, MOST_PERCENT = 30, 90
ANCHOR_STEP = 100
LABELS = 10
RELABEL_STEP = 7

ANCHOR_BLOCK = 4096
ROW_BLOCK = 8192
TREE_ANCHORS = 512


def spanning_tree(points: np.ndarray) -> Iterator[tuple[int, int, float]]:
    """Every point with its parent (-1 for the first) and the distance between
    them, parents first; the edges have the smallest total length."""
    points = points.astype(np.float64)
    gap, parent, outside = np.full(len(points), np.inf), np.full(len(points), -1), np.ones(len(points), bool)
    at = 0
    for _ in range(len(points)):
        yield at, int(parent[at]), float(np.sqrt(gap[at]))
        outside[at] = False
        squares = ((points - points[at]) ** 2).sum(axis=1)
        closer = outside & (squares < gap)
        gap[closer], parent[closer] = squares[closer], at
        at = int(np.argmin(np.where(outside, gap, np.inf)))


def scores_along_tree(anchors: np.ndarray, rows: np.ndarray,
                      wanted: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Every anchor with the rows that had to be scored and their exact scores.

    ``wanted(anchor, low, high)`` marks the rows whose score may matter, given
    bounds for the scores of all rows.
    """
    norms = np.sqrt((rows.astype(np.float64) ** 2).sum(axis=1))
    longest = np.sqrt((anchors.astype(np.float64) ** 2).sum(axis=1).max())
    if len(rows) and longest * norms.max() < 2**52:  # floats are exact here, and faster
        anchors, rows = anchors.astype(np.float64), rows.astype(np.float64)
    bounds: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for anchor, parent, edge in spanning_tree(anchors):
        if parent < 0:
            near, low, high = np.arange(len(rows)), np.empty(len(rows)), np.empty(len(rows))
        else:
            reach = norms * (edge * (1 + 1e-9) + longest * 1e-12)  # wide enough for rounding errors
            low, high = bounds[parent][0] - reach, bounds[parent][1] + reach
            near = np.flatnonzero(wanted(anchor, low, high))
        exact = rows[near] @ anchors[anchor]
        low[near] = high[near] = exact
        bounds[anchor] = low, high
        yield anchor, near, exact.astype(np.int64)


def _codes(left: pa.ChunkedArray, right: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Labels of two tables as numbers that are equal for equal labels."""
    codes = pa.chunked_array([*left.chunks, *right.chunks], left.type).combine_chunks().dictionary_encode().indices.to_numpy()
    return codes[:len(left)], codes[len(left):]


def _trees(table: pa.Table) -> Iterator[np.ndarray]:
    """Anchors for one tree each; those of one label lie near each other."""
    order = np.argsort(table.column("label").combine_chunks().dictionary_encode().indices.to_numpy(), kind="stable")
    return (order[at:at + TREE_ANCHORS] for at in range(0, len(order), TREE_ANCHORS))


def find_positives(count: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Search of a block: each anchor's ``count`` best other rows of its label."""

    def search(asked: pa.Table, block: pa.Table) -> pa.Table:
        names, ids = asked.column("anchor_id").to_numpy(), block.column("vec_id").to_numpy()
        own, labels = _codes(asked.column("label"), block.column("label"))
        anchors, rows = matrix(asked.column("vector")), matrix(block.column("vector"))
        out = [np.zeros((3, 0), np.int64)]
        for tree in _trees(asked) if len(ids) else ():

            def wanted(anchor: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
                same = (labels == own[tree[anchor]]) & (ids != names[tree[anchor]])
                if same.sum() > count:
                    same &= high >= np.partition(low[same], -count)[-count]
                return same

            for anchor, near, scores in scores_along_tree(anchors[tree], rows, wanted):
                at = tree[anchor]
                same = (labels[near] == own[at]) & (ids[near] != names[at])
                near, scores = near[same], scores[same]
                best = np.lexsort((ids[near], -scores))[:count]
                out.append(np.stack([np.full(len(best), names[at]), ids[near][best], scores[best]]))
        return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score"), np.concatenate(out, axis=1))))

    return search


def find_negatives(count: int, least: int, most: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Search of a block: for each anchor and positive the ``count`` best rows of
    another label within the percentages of the positive's score."""

    def search(asked: pa.Table, block: pa.Table) -> pa.Table:
        names, ids = asked.column("anchor_id").to_numpy(), block.column("vec_id").to_numpy()
        own, labels = _codes(asked.column("label"), block.column("label"))
        anchors, rows = matrix(asked.column("vector")), matrix(block.column("vector"))
        positives = [[(p["positive_id"], p["positive_score"]) for p in found] for found in asked.column("positives").to_pylist()]
        out = [np.zeros((5, 0), np.int64)]
        for tree in _trees(asked) if len(ids) else ():

            def wanted(anchor: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
                scores = [score for _, score in positives[tree[anchor]]]
                return (labels != own[tree[anchor]]) & (high * 100 >= min(scores) * least) & (low * 100 <= max(scores) * most)

            for anchor, near, scores in scores_along_tree(anchors[tree], rows, wanted):
                at = tree[anchor]
                other = labels[near] != own[at]
                near, scores = near[other], scores[other]
                order = np.lexsort((ids[near], -scores))
                near, scores = near[order], scores[order]
                for positive, score in positives[at]:
                    best = np.flatnonzero((scores * 100 >= score * least) & (scores * 100 <= score * most))[:count]
                    fixed = np.repeat([[names[at]], [positive], [score]], len(best), axis=1)
                    out.append(np.concatenate([fixed, ids[near[best]][None], scores[best][None]]))
        names = ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")
        return pa.table(dict(zip(names, np.concatenate(out, axis=1))))

    return search


def _in_blocks(anchors: DataFrame, rows: DataFrame, anchor_blocks: int, row_blocks: int, search: Callable, schema: str) -> DataFrame:
    """Run ``search`` on every block of anchors with every block of rows."""

    def block(name: str, count: int) -> Column:
        return F.pmod(F.xxhash64(name, F.lit(1)), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    left = anchors.withColumn("a", block("anchor_id", anchor_blocks)).withColumn("b", every(row_blocks))
    right = rows.withColumn("b", block("vec_id", row_blocks)).withColumn("a", every(anchor_blocks))
    return left.groupBy("a", "b").cogroup(right.groupBy("a", "b")).applyInArrow(
        lambda asked, found: search(asked, found) if asked.num_rows else _nothing(schema), schema)


def _nothing(schema: str) -> pa.Table:
    return pa.table({field.split()[0]: pa.array([], pa.int64()) for field in schema.split(", ")})


def _best(found: DataFrame, keys: list[str], score: str, other: str, count: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), other)
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, anchors: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                   positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least_percent: int = LEAST_PERCENT, most_percent: int = MOST_PERCENT) -> DataFrame:
    """Hard negatives of every row where ``anchors`` holds: ``anchor_id``,
    ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``.

    A positive is one of the anchor's ``positives`` best other rows of its label.
    Its negatives are the first ``negatives`` rows of other labels that score
    from ``least_percent`` to ``most_percent`` of it.  Higher scores come first,
    ties go to the smaller id.

    Rows with a NULL id or label and vectors that :func:`integer_vectors` leaves
    out take no part.  An anchor id that repeats counts once, with its smallest
    label and vector, and no row with that id is its positive; other repeats of
    an id count once each.  Positives with a negative score have no negatives.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).alias("label"), F.col(vector_col).alias("embedding"),
                          F.coalesce(anchors, F.lit(False)).alias("asks"))
    rows, _, count = integer_vectors(rows.filter("vec_id is not null and label is not null"), "embedding")
    asking = rows.filter("asks").groupBy(F.col("vec_id").alias("anchor_id")).agg(F.min(F.struct("label", "vector")).alias("row"))
    asking = written(asking.select("anchor_id", "row.*"), "anchors")
    blocks = max(1, -(-asking.count() // ANCHOR_BLOCK)), max(1, -(-count // ROW_BLOCK))
    rows = rows.drop("asks")

    near = _in_blocks(asking, rows, *blocks, find_positives(positives), "anchor_id long, positive_id long, positive_score long")
    near = _best(near, ["anchor_id"], "positive_score", "positive_id", positives).filter("positive_score >= 0")
    near = near.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    found = _in_blocks(asking.join(near, "anchor_id"), rows, *blocks, find_negatives(negatives, least_percent, most_percent),
                       "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    best = _best(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return best.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def embedding_hard_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding.  Every seventh row first moves
    on to the next label, which puts some rows of the wrong label close by."""
    table = spark.read.parquet(table_path(base_dir, "embeddings"))
    moved = F.when(F.col("vec_id") % RELABEL_STEP == 0, (F.col("label") + 1) % LABELS).otherwise(F.col("label"))
    return hard_negatives(table.withColumn("label", moved), F.col("vec_id") % ANCHOR_STEP == 0)
