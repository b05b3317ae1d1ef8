"""Hard negatives by search in packed R-trees.

For an anchor, the rows of its own label that are most like it are positives.
A hard negative is a row of another label that is nearly as like the anchor as
a positive is, but not more.  Likeness is the inner product of quantised
vectors: each component x counts as floor(256 x), so scores are whole numbers
and every result is exact.

Rows are sorted into slabs by their first component, and each slab becomes
trees of up to ``TREE_ROWS`` rows by sort-tile-recursive packing over the
further components.  A node knows the least and greatest value of each
component, and thus an interval for the inner product of an anchor with any
row below it.  A search takes the node with the highest upper bound first and
leaves out nodes whose interval misses the wanted scores, or whose upper bound
is strictly below the k-th best score so far.

Anchors go to all trees, in blocks.  Both sides are written tables, so a task
reads one part of each, and nothing is broadcast.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from popsynth.session import materialize

SCALE = 256
#: Larger components would make inner products inexact.
LARGEST = 1 << 22
TREE_ROWS, LEAF_ROWS, FANOUT = 8192, 64, 8
#: Anchors of one search row.
ANCHORS = 512

TREE = "ids binary, labels binary, vectors binary"


def str_order(vectors: np.ndarray, leaf: int = LEAF_ROWS) -> np.ndarray:
    """The order of rows that sort-tile-recursive packing gives: each run of ``leaf`` rows is a box.

    With many components the slabs per component are two, so each sort halves
    the rows, at a whole number of boxes, and the halves go on with the next.
    The first component comes last, as the rows are already a slab of it.
    """
    order = np.arange(len(vectors))
    spans, component = [(0, len(order))], 1
    while spans:
        halves = []
        for a, b in spans:
            if b - a > leaf:
                part = order[a:b]
                order[a:b] = part[np.argsort(vectors[part, component % vectors.shape[1]], kind="stable")]
                middle = a + -(-((b - a) // leaf) // 2) * leaf
                halves += [(a, middle), (middle, b)]
        spans, component = halves, component + 1
    return order


class Tree:
    """An R-tree over rows that lie in packing order."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors.astype(np.float64)
        starts = np.arange(0, len(ids), LEAF_ROWS)
        self.levels = [(np.minimum.reduceat(self.vectors, starts), np.maximum.reduceat(self.vectors, starts))]
        while len(self.levels[-1][0]) > 1:
            low, high = self.levels[-1]
            starts = np.arange(0, len(low), FANOUT)
            self.levels.append((np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)))

    def bounds(self, anchors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each level, the intervals of inner products of anchors (rows) and nodes (columns)."""
        up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
        return [(up @ low.T + down @ high.T, up @ high.T + down @ low.T) for low, high in self.levels]

    def best(self, scores: dict[int, np.ndarray], anchor: np.ndarray, bounds: list, allowed: np.ndarray, k: int,
             least: float, most: float) -> list[tuple[int, int]]:
        """The first ``k`` allowed rows with a score from ``least`` to ``most``, as (-score, id).

        ``bounds`` are the anchor's own; ``scores`` remembers its scores of
        leaves from one search to the next.
        """
        found: list[tuple[int, int]] = []
        top = len(self.levels) - 1
        queue = [(-bounds[top][1][0], top, 0)]
        while queue:
            upper, level, node = heapq.heappop(queue)
            if len(found) == k and -upper < -found[-1][0]:
                break
            if level:
                for child in range(node * FANOUT, min((node + 1) * FANOUT, len(self.levels[level - 1][0]))):
                    low, high = bounds[level - 1][0][child], bounds[level - 1][1][child]
                    if high >= least and low <= most and not (len(found) == k and high < -found[-1][0]):
                        heapq.heappush(queue, (-high, level - 1, child))
                continue
            rows = slice(node * LEAF_ROWS, (node + 1) * LEAF_ROWS)
            if node not in scores:
                scores[node] = self.vectors[rows] @ anchor
            own = scores[node]
            good = allowed[rows] & (own >= least) & (own <= most)
            if len(found) == k:
                good &= own >= -found[-1][0]
            at = np.flatnonzero(good)
            if len(at):
                found = sorted([*found, *zip((-own[at]).astype(int).tolist(), self.ids[rows][at].tolist())])[:k]
        return found


def _packed(rows: DataFrame) -> DataFrame:
    """Trees of rows (id, label, vector), one in a row."""
    slabs = rows.repartitionByRange(F.get("vector", F.lit(0)), "id").sortWithinPartitions(F.get("vector", F.lit(0)), "id")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def tree() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            ids, labels = (table.column(c).to_numpy() for c in ("id", "label"))
            vectors = table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
            order = str_order(vectors)
            cells = (ids[order].astype("<i8"), labels[order].astype("<i8"), vectors[order].astype("<i4"))
            return pa.RecordBatch.from_arrays([pa.array([c.tobytes()]) for c in cells], names=["ids", "labels", "vectors"])

        for batch in batches:
            while batch.num_rows:
                room = TREE_ROWS - sum(b.num_rows for b in held)
                held.append(batch.slice(0, room))
                batch = batch.slice(room)
                if sum(b.num_rows for b in held) == TREE_ROWS:
                    yield tree()
                    held = []
        if held:
            yield tree()

    return slabs.mapInArrow(run, TREE)


def _searched(trees: DataFrame, anchors: DataFrame, k: int, negatives: bool) -> DataFrame:
    """The first ``k`` rows of each tree for each target of each anchor.

    ``anchors`` has ``id``, ``label``, ``vector`` and ``targets``, an array of
    (target, least, most).  Negatives are rows of another label than the
    anchor's, positives other rows of the same.
    """
    block = F.pmod(F.xxhash64("id"), F.lit(max(1, anchors.count() // ANCHORS)))
    blocks = materialize(anchors.groupBy(block.alias("block")).agg(
        F.collect_list(F.struct("id", "label", "vector", "targets")).alias("anchors")).select("anchors"), "anchor-blocks")
    pairs = trees.hint("shuffle_replicate_nl").crossJoin(blocks)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                ids, labels = (np.frombuffer(row[c], "<i8") for c in ("ids", "labels"))
                tree = Tree(ids, labels, np.frombuffer(row["vectors"], "<i4").reshape(len(ids), -1))
                vectors = np.array([a["vector"] for a in row["anchors"]], np.float64)
                bounds, found = tree.bounds(vectors), []
                for i, anchor in enumerate(row["anchors"]):
                    same = (labels == anchor["label"]) & (ids != anchor["id"])
                    allowed = labels != anchor["label"] if negatives else same
                    own, scores = [(low[i], high[i]) for low, high in bounds], {}
                    for target, least, most in (t.values() for t in anchor["targets"]):
                        best = tree.best(scores, vectors[i], own, allowed, k, least, most)
                        found += ((anchor["id"], target, other, -score) for score, other in best)
                columns = zip(*found) if found else [()] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                                 names=["anchor_id", "target", "id", "score"])

    found = pairs.mapInArrow(run, "anchor_id bigint, target bigint, id bigint, score bigint")
    order = Window.partitionBy("anchor_id", "target").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                        least_percent: int = 80, id_column: str = "vec_id", label_column: str = "label",
                        vector_column: str = "embedding") -> DataFrame:
    """The hard negatives of every anchor and positive.

    Anchors are the rows where ``is_anchor`` holds.  Each anchor's first
    ``positives`` other rows of its label are its positives.  For each, the
    first ``negatives`` rows of other labels are returned whose score is at
    least ``least_percent`` percent of the positive's and not above it.
    Higher scores come first, then smaller ids.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  Rows take no part if their id,
    label or vector is null, if a component is null, not finite or 2^14 or
    more in size, or if the vector is shorter than the longest.  Of rows with
    one id, the least by label and vector counts.  Other columns are ignored,
    and an empty table gives an empty result.
    """
    vector = F.transform(rows[vector_column], lambda x: F.floor(x.cast("double") * SCALE))
    fit = F.forall(rows[vector_column], lambda x: F.coalesce(F.abs(x.cast("double")) * SCALE < LARGEST, F.lit(False)))
    parts = (rows.where(fit & rows[id_column].isNotNull() & rows[label_column].isNotNull() & (F.size(rows[vector_column]) > 0))
             .select(rows[id_column].cast("bigint").alias("id"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
                     rows[label_column].cast("bigint").alias("label"), F.transform(vector, lambda x: x.cast("int")).alias("vector")))
    parts = materialize(parts.groupBy("id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row"))
                        .select("id", "row.*"), "vectors")
    length = parts.agg(F.max(F.size("vector"))).first()[0]
    parts = parts.where(F.size("vector") == F.lit(length))
    trees = materialize(_packed(parts.select("id", "label", "vector")), "trees")

    every = F.struct(F.lit(0).cast("bigint").alias("target"), F.lit(float("-inf")).alias("least"), F.lit(float("inf")).alias("most"))
    anchors = parts.where("is_anchor").select("id", "label", "vector")
    liked = materialize(_searched(trees, anchors.withColumn("targets", F.array(every)), positives, negatives=False)
                        .select("anchor_id", "id", "score"), "positives")
    # A quotient that is whole comes out exact, so rounding up loses no score.
    window = F.struct(F.col("id").alias("target"), F.ceil(F.col("score") * least_percent / 100).cast("double").alias("least"),
                      F.col("score").cast("double").alias("most"))
    targets = liked.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(window).alias("targets"))
    found = _searched(trees, anchors.join(targets, "id"), negatives, negatives=True)
    scores = liked.select("anchor_id", F.col("id").alias("target"), F.col("score").alias("positive_score"))
    return found.join(scores, ["anchor_id", "target"]).select(
        "anchor_id", F.col("target").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
