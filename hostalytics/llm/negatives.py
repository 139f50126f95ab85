"""Hard negatives of anchor vectors, searched in a multiway hyperplane tree (GNAT).

The tree is fitted on a bounded sample and holds every vector. Each node divides
its vectors among split points, the nearest one wins, and keeps the range of
distances from each split point to each sibling's vectors. What an anchor looks
for lies in a ring around it; a subtree is left out when the rings around the split
points show that it can't reach into it. Leaves that remain are compared in full.

Inner products become distances by one more component: with M the length of the
longest vector, x gets sqrt(M^2 - |x|^2) and an anchor 0, so that the squared
distance is M^2 + |anchor|^2 - 2 * product.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hostalytics.session import run_dir

#: Vectors of the sample, split points of a node, sampled vectors below which a node isn't divided, and levels at most.
SAMPLE, FANOUT, LEAF, DEPTH = 16_384, 8, 512, 3
#: Vectors of a leaf and anchors that one task compares, and anchors compared at once.
PIECE, BLOCK, STEP = 16_384, 65_536, 256


def dense(arrays: pd.Series, width: int) -> np.ndarray:
    """Rows of a matrix; shorter vectors are filled up with zeros."""
    rows = np.zeros((len(arrays), width))
    for row, values in zip(rows, arrays):
        row[:len(values)] = values
    return rows


def _distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    squares = (vectors**2).sum(1)[:, None] + (points**2).sum(1)[None, :] - 2 * vectors @ points.T
    return np.sqrt(np.maximum(squares, 0))


@dataclass
class Node:
    """Split points with their subtrees (a leaf has none) and, by split point and subtree, the least and greatest distance."""

    number: int
    splits: np.ndarray | None = None
    below: list[Node] = field(default_factory=list)
    least: np.ndarray | None = None
    greatest: np.ndarray | None = None

    def nodes(self) -> Iterator[Node]:
        yield self
        for node in self.below:
            yield from node.nodes()


def fit(sample: np.ndarray, fanout: int = FANOUT, leaf: int = LEAF, depth: int = DEPTH) -> Node:
    """A tree of split points far from each other; its ranges are still empty."""
    made = iter(range(1 << 30))

    def grow(rows: np.ndarray, level: int) -> Node:
        node = Node(next(made))
        if level == depth or len(rows) <= leaf:
            return node
        chosen = [0]
        nearest = _distances(rows, rows[:1])[:, 0]
        while len(chosen) < fanout and nearest.max() > 0:
            chosen.append(int(nearest.argmax()))
            nearest = np.minimum(nearest, _distances(rows, rows[chosen[-1:]])[:, 0])
        if len(chosen) > 1:  # equal vectors can't be divided
            node.splits = rows[chosen]
            node.least, node.greatest = np.full((len(chosen),) * 2, np.inf), np.full((len(chosen),) * 2, -np.inf)
            side = _distances(rows, node.splits).argmin(1)
            node.below = [grow(rows[side == i], level + 1) for i in range(len(chosen))]
        return node

    return grow(sample, 0)


def place(root: Node, rows: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, int, float, float]]]:
    """Leaf of each vector, and the ranges (node, split point, subtree, least, greatest) that these vectors need."""
    leaves, ranges = np.full(len(rows), root.number), []

    def go(node: Node, at: np.ndarray) -> None:
        if not node.below:
            leaves[at] = node.number
            return
        distances = _distances(rows[at], node.splits)
        side = distances.argmin(1)
        for i, subtree in enumerate(node.below):
            if (own := side == i).any():
                ranges.extend((node.number, split, i, float(d.min()), float(d.max())) for split, d in enumerate(distances[own].T))
                go(subtree, at[own])

    go(root, np.arange(len(rows)))
    return leaves, ranges


def reachable(root: Node, anchors: np.ndarray, inner: np.ndarray, outer: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(leaf, anchors) for every leaf that may hold a vector whose distance from an anchor lies between ``inner`` and ``outer``."""
    def go(node: Node, at: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        if not node.below:
            yield node.number, at
            return
        distances = _distances(anchors[at], node.splits)[:, :, None]
        near = (distances - node.greatest <= outer[at, None, None]) & (node.least - distances <= outer[at, None, None])
        reached = (near & (distances + node.greatest >= inner[at, None, None])).all(1)
        for i, subtree in enumerate(node.below):
            if reached[:, i].any():
                yield from go(subtree, at[reached[:, i]])

    if len(anchors):
        yield from go(root, np.arange(len(anchors)))


@dataclass
class Index:
    """A fitted tree, its sample, and what tasks need to know of all vectors. Its size doesn't grow with their number."""

    width: int
    longest: float  # square of M
    sample: pd.DataFrame
    vectors: np.ndarray  # of the sample
    root: Node = field(init=False)
    pieces: dict[int, int] = field(default_factory=dict)  # tasks among which the vectors of a leaf are divided

    def __post_init__(self) -> None:
        self.root = fit(self.lift(self.vectors))

    def lift(self, rows: np.ndarray) -> np.ndarray:
        return np.column_stack([rows, np.sqrt(np.maximum(self.longest - (rows**2).sum(1), 0))])

    def ring(self, anchors: np.ndarray, least: np.ndarray, greatest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distances at which products between two bounds lie, widened by more than rounding can change."""
        far = self.longest + (anchors**2).sum(1)
        slack = 1e-6 * math.sqrt(self.longest + 1)
        return np.sqrt(np.maximum(far - 2 * greatest, 0)) - slack, np.sqrt(np.maximum(far - 2 * least, 0)) + slack


def best(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, column, rank from 0) of the k highest allowed scores of each row; of equal scores the first columns."""
    if scores.shape[1] > k:
        masked = np.where(allowed, scores, -np.inf)
        allowed = allowed & (scores >= -np.partition(-masked, k - 1, axis=1)[:, k - 1:k])
    row, column = np.nonzero(allowed)
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    return row[rank < k], column[rank < k], rank[rank < k]


def _compare(asked: pd.DataFrame, known: pd.DataFrame, vectors: np.ndarray, same_label: bool, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int, np.ndarray]]:
    """(asked row, known row, rank, window, score) of each asked vector's k best known ones in each of its windows; ``vectors`` are those of ``known``."""
    ids, labels = known["vec_id"].to_numpy(), known["label"].to_numpy()
    for start in range(0, len(asked), STEP):
        part = asked.iloc[start:start + STEP]
        scores = dense(part["vector"], vectors.shape[1]) @ vectors.T
        fits = ((part["label"].to_numpy()[:, None] == labels) == same_label) & (part["vec_id"].to_numpy()[:, None] != ids)
        least, greatest = (np.array(part[c].tolist(), float) for c in ("least", "greatest"))
        for window in range(least.shape[1]):
            row, column, rank = best(scores, fits & (scores >= least[:, window, None]) & (scores <= greatest[:, window, None]), k)
            yield row + start, column, rank, window, scores[row, column]


def _index(rows: DataFrame) -> Index:
    """Fit the tree on a sample of the vectors and take the ranges of distances and the sizes of leaves from all."""
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    n, width, longest = rows.agg(F.count("*"), F.max(F.size("vector")), F.max(length)).first()
    sample = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(max(n, 1))) < SAMPLE).limit(2 * SAMPLE).toPandas().sort_values("vec_id")
    index = Index(width or 0, longest or 0.0, sample.drop(columns="vector"), dense(sample["vector"], width or 0))

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            leaves, ranges = place(index.root, index.lift(dense(frame["vector"], index.width)))
            sizes = [(int(leaf), -1, -1, 0.0, 0.0, int(size)) for leaf, size in zip(*np.unique(leaves, return_counts=True))]
            yield pd.DataFrame(sizes + [(*found, 0) for found in ranges], columns=["node", "split", "below", "least", "greatest", "size"])

    measured = rows.mapInPandas(measure, "node int, split int, below int, least double, greatest double, size long")
    nodes = {node.number: node for node in index.root.nodes()}
    for node, split, below, least, greatest, size in measured.groupBy("node", "split", "below").agg(F.min("least"), F.max("greatest"), F.sum("size")).collect():
        if split < 0:
            index.pieces[node] = math.ceil(size / PIECE)
        else:
            nodes[node].least[split, below], nodes[node].greatest[split, below] = least, greatest
    return index


def _search(rows: DataFrame, asked: DataFrame, index: Index, blocks: int, same_label: bool, k: int) -> DataFrame:
    """(anchor_id, window, rank, vec_id, score): the k best vectors of each asked one in each of its windows.

    A window is a range of scores, from ``least`` to ``greatest``. The k-th best score
    in the sample bounds it from below, and only the leaves that its ring reaches
    are compared.
    """
    key = "leaf int, piece int, vec_id long, label long, vector array<bigint>"

    def file(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            leaves, _ = place(index.root, index.lift(dense(frame["vector"], index.width)))
            piece = pd.util.hash_array(frame["vec_id"].to_numpy()) % np.array([index.pieces[leaf] for leaf in leaves], np.uint64)
            yield frame.assign(leaf=leaves, piece=piece.astype(int))

    def send(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in filter(len, frames):
            least, greatest = (np.array(frame[c].tolist(), float) for c in ("least", "greatest"))
            for row, _, rank, window, score in _compare(frame, index.sample, index.vectors, same_label, k):
                least[row[rank == k - 1], window] = score[rank == k - 1]
            anchor, window = np.nonzero(least <= greatest)
            vectors = dense(frame["vector"], index.width)[anchor]
            inner, outer = index.ring(vectors, least[anchor, window], greatest[anchor, window])
            for leaf, at in reachable(index.root, np.column_stack([vectors, np.zeros(len(vectors))]), inner, outer):
                some = frame.iloc[np.unique(anchor[at])]
                for piece in range(index.pieces.get(leaf, 0)):
                    yield some.assign(leaf=leaf, piece=piece)

    def compare(asks: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        known = known.sort_values("vec_id")
        ids, anchors = known["vec_id"].to_numpy(), asks["vec_id"].to_numpy()
        found = [pd.DataFrame({"anchor_id": anchors[row], "window": window, "vec_id": ids[column], "score": score.astype(np.int64)})
                 for row, column, _, window, score in _compare(asks, known, dense(known["vector"], index.width), same_label, k)]
        return pd.concat(found) if found else pd.DataFrame({"anchor_id": [], "window": [], "vec_id": [], "score": []}, dtype="int64")

    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block")
    left = asked.mapInPandas(send, f"{key}, least array<double>, greatest array<double>").select("*", block).groupBy("leaf", "piece", "block")
    right = rows.mapInPandas(file, key).select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")).groupBy("leaf", "piece", "block")
    near = left.cogroup(right).applyInPandas(compare, "anchor_id long, window int, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchor: Column, n_positives: int = 5, n_negatives: int = 3, percent: tuple[int, int] = (50, 95)) -> DataFrame:
    """For each anchor and each of its positives, the best vectors of other labels that score well below that positive.

    ``vectors`` has vec_id, label and an integer vector; ``anchor`` tells which rows are
    anchors. Scores are inner products, higher ones come first and ties go to the
    smaller id. Positives are the first ``n_positives`` other vectors of the anchor's
    label, negatives the first ``n_negatives`` whose score lies between the given
    percentages of the positive's score; there are none if that is negative.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``
    and ``negative_score``. Fewer candidates give fewer rows. Rows with a null take no
    part, of several rows with one id the least by label and vector counts, shorter
    vectors count as filled up with zeros, and scores must stay below 2^45.
    """
    folder = run_dir(vectors.sparkSession, "negatives")
    one = vectors.where("vec_id is not null and label is not null and vector is not null").groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    one.agg(F.min(F.struct(F.col("label").cast("long").alias("label"), "vector")).alias("own")).select("vec_id", "own.*").write.parquet(f"{folder}/vectors")
    rows = vectors.sparkSession.read.parquet(f"{folder}/vectors")
    index, anchors = _index(rows), rows.where(anchor)
    blocks = math.ceil(max(anchors.count(), 1) / BLOCK)

    every = F.array(F.lit(float("inf")))
    asked = anchors.select("*", F.transform(every, lambda x: -x).alias("least"), every.alias("greatest"))
    _search(rows, asked, index, blocks, True, n_positives).drop("window").write.parquet(f"{folder}/positives")
    positives = vectors.sparkSession.read.parquet(f"{folder}/positives")

    scores = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.transform(F.array_sort(F.collect_list(F.struct("rank", "score"))), lambda p: p["score"]).alias("scores"))
    bounds = lambda near, none: F.transform(F.sequence(F.lit(0), F.lit(n_positives - 1)), lambda i: F.coalesce(near(F.get("scores", i)).cast("double"), F.lit(none)))
    asked = anchors.join(scores, "vec_id").select("vec_id", "label", "vector", bounds(lambda s: F.ceil(s * percent[0] / 100), float("inf")).alias("least"),
                                                  bounds(lambda s: F.floor(s * percent[1] / 100), -float("inf")).alias("greatest"))
    negatives = _search(rows, asked, index, blocks, False, n_negatives).withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
    pairs = positives.select("anchor_id", (F.col("rank") - 1).alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return pairs.join(negatives, ["anchor_id", "window"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
