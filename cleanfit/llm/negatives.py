"""Hard negatives for contrastive training: rows of another label that score nearly as
high for an anchor as its own positives.

Anchors of one group are the nodes of a minimum spanning tree over their vectors. A
candidate's score for an anchor differs from its score for the anchor's parent by at most
the length of the edge times the candidate's norm. So scores computed at the root bound
those of all other anchors, level by level, and only candidates whose bounds overlap an
anchor's window are scored again. The narrower the edges, the fewer these are; between
unrelated vectors the bounds are wide and nearly all candidates are scored.

Groups of anchors and shards of candidates meet in a grid of tasks. Equal vectors of one
label score alike, so of each such set only as many rows take part as a result can name.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cleanfit.llm.sizes import broadcast_if_small
from cleanfit.llm.topk import matrix, product, quantised

SHARD_VECTORS = 32_768
GROUP_ANCHORS = 4_096
#: Candidates whose bounds are held at once, for all anchors of a group.
BLOCK = 512
_LEAST = np.iinfo(np.int64).min


class AnchorTree:
    """A minimum spanning tree over anchors, as levels from the root on."""

    def __init__(self, anchors: np.ndarray):
        self.anchors = anchors
        count = len(anchors)
        points = anchors.astype(np.float64)
        squares = (points**2).sum(1)
        self.parent = np.zeros(count, np.int64)
        distance = np.full(count, np.inf)
        self.edge = np.zeros(count)
        depth = np.zeros(count, np.int64)
        outside = np.ones(count, bool)
        node = 0
        for _ in range(count - 1):
            outside[node] = False
            away = np.sqrt(np.maximum(squares + squares[node] - 2 * (points @ points[node]), 0))
            nearer = outside & (away < distance)
            distance[nearer], self.parent[nearer] = away[nearer], node
            node = int(np.where(outside, distance, np.inf).argmin())
            depth[node] = depth[self.parent[node]] + 1
            # A little longer than it is, so that rounding never narrows a bound.
            self.edge[node] = distance[node] * (1 + 1e-9) + 1e-3
        self.levels = [np.flatnonzero(depth == d) for d in range(1, depth.max(initial=0) + 1)]

    def scores(self, weights: np.ndarray, low: np.ndarray, high: np.ndarray, eligible: np.ndarray) -> np.ndarray:
        """Exact scores (anchors by candidates) wherever an eligible pair may lie within the
        anchor's limits; the lowest integer elsewhere."""
        norms = np.sqrt((weights.astype(np.float64) ** 2).sum(1)) * (1 + 1e-9)
        exact = np.full((len(self.anchors), len(weights)), _LEAST)
        root = product(self.anchors[:1], weights)
        exact[0] = np.where(eligible[0], root[0], _LEAST)
        least, most = np.empty(exact.shape), np.empty(exact.shape)
        least[0] = most[0] = root[0]
        for level in self.levels:
            slack = self.edge[level, None] * norms
            below, above = least[self.parent[level]] - slack, most[self.parent[level]] + slack
            row, column = np.nonzero(eligible[level] & (above >= low[level, None]) & (below <= high[level, None]))
            if 8 * len(row) > below.size:
                found = product(self.anchors[level], weights)
                exact[level[row], column] = found[row, column]
                below = above = found
            elif len(row):
                found = np.einsum("ij,ij->i", self.anchors[level[row]], weights[column])
                exact[level[row], column] = below[row, column] = above[row, column] = found
            least[level], most[level] = below, above
        return exact


class Best:
    """The highest scores of each window met so far, ties to smaller keys."""

    def __init__(self, windows: int, count: int):
        self.count = count
        self.window, self.score, self.key = (np.zeros(0, np.int64) for _ in range(3))
        self.worst = np.full(windows, _LEAST)

    def add(self, window: np.ndarray, score: np.ndarray, key: np.ndarray) -> None:
        window, score, key = (np.concatenate(pair) for pair in ((self.window, window), (self.score, score), (self.key, key)))
        order = np.lexsort((key, ~score, window))
        window, score, key = window[order], score[order], key[order]
        place = np.arange(len(window)) - np.searchsorted(window, window)
        keep = place < self.count
        self.window, self.score, self.key = window[keep], score[keep], key[keep]
        full = place == self.count - 1
        self.worst[window[full]] = score[full]


def search(anchors: np.ndarray, labels: np.ndarray, limits: np.ndarray, same: bool, count: int, rows: tuple) -> Best:
    """The best `count` candidates of the same or another label for every anchor within
    each of its limits: `limits` is anchors by windows by (least, most score)."""
    keys, weights, others = rows
    windows = limits.shape[1]
    tree, best = AnchorTree(anchors), Best(len(anchors) * windows, count)
    for start in range(0, len(keys), BLOCK):
        part = slice(start, start + BLOCK)
        eligible = (labels[:, None] == others[part]) == same
        floor = np.maximum(limits[:, :, 0], best.worst.reshape(-1, windows))
        scores = tree.scores(weights[part], floor.min(1), limits[:, :, 1].max(1), eligible)
        for window in range(windows):
            fits = (scores > _LEAST) & (scores >= floor[:, window, None]) & (scores <= limits[:, window, 1, None])
            if fits.shape[1] > count:
                ranked = np.where(fits, scores, _LEAST)
                fits &= scores >= np.partition(ranked, -count, axis=1)[:, -count, None]
            anchor, column = np.nonzero(fits)
            best.add(anchor * windows + window, scores[anchor, column], keys[part][column])
    return best


def _in_grid(anchors: DataFrame, rows: DataFrame, same: bool, count: int, share: tuple[int, int]) -> DataFrame:
    """`anchor`, `positive_score`, `found` and `score`: the best candidates of each shard.
    Without positive scores every anchor has one window without limits."""
    total, queries = rows.count(), anchors.count()
    width = rows.agg(F.max(F.size("weights"))).first()[0] or 0
    shards, groups = 1 + total // SHARD_VECTORS, 1 + queries // GROUP_ANCHORS

    def dealt(df: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        place = F.pmod(F.xxhash64("key"), F.lit(own_count)).cast("int").alias(own)
        # Both sides come from one table; new columns tell them apart.
        return df.select(*(F.col(c).alias(c) for c in df.columns), place, F.explode(F.sequence(F.lit(0), F.lit(other_count - 1))).alias(other))

    def run(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if not len(anchors) or not len(rows):
            return pd.DataFrame({c: [] for c in ("anchor", "positive_score", "found", "score")}, dtype="int64")
        windows = max(1, anchors["positive_scores"].map(len).max())
        limits = np.full((len(anchors), windows, 2), (np.iinfo(np.int64).max, _LEAST), np.int64)
        wanted = np.zeros((len(anchors), windows), np.int64)
        for i, scores in enumerate(anchors["positive_scores"]):
            if same:
                limits[i, 0] = _LEAST, np.iinfo(np.int64).max
            for j, score in enumerate(map(int, scores)):
                limits[i, j] = -(-share[0] * score // 100), share[1] * score // 100
                wanted[i, j] = score
        columns = rows["key"].to_numpy(), matrix(rows["weights"], width), rows["label"].to_numpy()
        best = search(matrix(anchors["weights"], width), anchors["label"].to_numpy(), limits, same, count, columns)
        names = anchors["key"].to_numpy()[best.window // windows]
        return pd.DataFrame({"anchor": names, "positive_score": wanted.ravel()[best.window], "found": best.key, "score": best.score})

    place = ["shard", "anchor_group"]
    left = dealt(anchors, "anchor_group", groups, "shard", shards).groupBy(*place)
    right = dealt(rows, "shard", shards, "anchor_group", groups).groupBy(*place)
    parts = left.cogroup(right).applyInPandas(run, "anchor long, positive_score long, found long, score long")
    order = Window.partitionBy("anchor", "positive_score").orderBy(F.desc("score"), "found")
    return parts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, share: tuple[int, int] = (30, 90),
    key: str = "vec_id", vector: str = "embedding", label: str = "label", scale: int = 256,
) -> DataFrame:
    """For every row that fulfils `is_anchor` and each of its positives, the best negatives.

    Scores are inner products of the vectors as integers floor(scale * x); ties go to the
    smaller key. An anchor's positives are its highest-scoring other rows of the same label.
    Its negatives for one positive are the highest-scoring rows of other labels whose score
    is between the two percentages `share` of the positive's. Returns `anchor_id`,
    `positive_id`, `rank` from 1, `negative_id`, `positive_score` and `negative_score`.

    Keys and labels are integers. Rows with a null key, label or vector, or with a component
    that is null or not finite, take no part. Of rows that share a key the one with the
    smallest label and vector counts. Where fewer rows qualify, all are returned; an anchor
    without positives or negatives doesn't appear. Other columns are not read.
    """
    rows = quantised(vectors, is_anchor, key, vector, scale, F.col(label).cast("long").alias("label")).where("label is not null")
    rows = rows.groupBy("key").agg(F.min(F.struct("label", "weights", "wanted")).alias("row")).select("key", "row.*").checkpoint()
    equal = Window.partitionBy("weights", "label").orderBy("key")
    kept = rows.withColumn("n", F.row_number().over(equal)).where(F.col("n") <= max(positives + 1, negatives)).drop("n", "wanted").checkpoint()
    anchors = rows.where("wanted")
    # Anchors with equal vectors and labels share one search, under the smallest key.
    classes = anchors.groupBy("weights", "label").agg(F.min("key").alias("key")).checkpoint()
    shared = broadcast_if_small(classes.select("weights", "label", F.col("key").alias("anchor")))
    members = anchors.join(shared, ["weights", "label"]).select(F.col("key").alias("anchor_id"), "anchor")

    alone = classes.withColumn("positive_scores", F.array().cast("array<long>"))
    near = _in_grid(alone, kept, True, positives + 1, share).select("anchor", F.col("found").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()
    scores = near.groupBy(F.col("anchor").alias("key")).agg(F.sort_array(F.collect_set("positive_score")).alias("positive_scores"))
    far = _in_grid(classes.join(scores, "key"), kept, False, negatives, share).checkpoint()

    own = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    pairs = members.join(broadcast_if_small(near), "anchor").where("anchor_id != positive_id")
    pairs = pairs.withColumn("n", F.row_number().over(own)).where(F.col("n") <= positives)
    found = pairs.join(broadcast_if_small(far), ["anchor", "positive_score"])
    return found.select("anchor_id", "positive_id", "rank", F.col("found").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
