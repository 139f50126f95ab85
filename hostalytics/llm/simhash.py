"""Near-duplicate documents by SimHash fingerprints and meet-in-the-middle ball hashing.

Two fingerprints at most ``radius`` bits apart share a variant that lies within
half the radius (rounded up for one of them, down for the other) of both. Every
distinct fingerprint is sent to the partitions that its variants belong to, the
variants are formed and sorted there, and colliding fingerprints are linked to
the smallest close member of the variant, never pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from hostalytics.llm.components import components, cut

BITS = 64
#: Shingle hashes whose bits are counted at once, and fingerprints whose variants are sorted at once.
HASHES_AT_ONCE, ROWS_AT_ONCE = 1 << 16, 50_000


def fingerprint(text: bytes | None, width: int = 3) -> int:
    """SimHash of the word shingles of a UTF-8 text, repeats counted; 0 without words.

    A-Z count as a-z and words end at ASCII white space. A text of fewer than
    ``width`` words is one shingle. A bit is set if it is set in over half the
    shingles' XXH64 hashes (seed 42).
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined, width = b" ".join(words), min(width, len(words))
    ends = list(accumulate(map(len, words), lambda end, size: end + 1 + size))
    digest, spans = xxhash.xxh64_intdigest, zip([0, *(end + 1 for end in ends)], ends[width - 1:])
    hashes = np.fromiter((digest(joined[i:j], 42) for i, j in spans), np.uint64, len(ends) - width + 1)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[at:at + HASHES_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprint(text: Column, width: int = 3) -> Column:
    """The fingerprint of a text column as a signed 64-bit number; null counts as empty."""
    @F.pandas_udf(T.LongType())
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, width) for t in texts], np.uint64).view(np.int64))

    return run(F.coalesce(text, F.lit("")).cast("binary"))


def _flips(radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Bit masks that lead to a fingerprint's variants: near ones, and one step farther for odd radii.

    Fingerprints exactly an odd radius apart differ in parity, so only those with
    an odd number of set bits take the farther step. Most of the differing
    bits lie in one half of the word, so its masks stay within a half.
    """
    near = [sum(1 << b for b in c) for n in range(radius // 2 + 1) for c in combinations(range(BITS), n)]
    halves = (range(BITS // 2), range(BITS // 2, BITS)) if radius % 2 else ()
    far = [sum(1 << b for b in c) for half in halves for c in combinations(half, radius // 2 + 1)]
    return np.array(near, np.uint64), np.array(far, np.uint64)


def _star(key: np.ndarray, value: np.ndarray, near: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Link all values of each key to the smallest near one among them."""
    order = np.argsort(key, kind="stable")
    key, value, near = key[order], value[order], near[order]
    same = key[1:] == key[:-1]
    shared = np.r_[same, False] | np.r_[False, same]
    key, value, near = key[shared], value[shared], near[shared]
    if not len(key):
        return value, value
    start = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    centre, has = np.minimum.reduceat(np.where(near, value, np.uint64(2**64 - 1)), start), np.logical_or.reduceat(near, start)
    sizes = np.diff(np.r_[start, len(key)])
    centre, has = np.repeat(centre, sizes), np.repeat(has, sizes)
    fits = has & (centre != value) & (np.bitwise_count(centre ^ value) <= radius)
    return centre[fits], value[fits]


def _forest(a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
    """One link for each node to the smallest that it reaches through the given links."""
    nodes, ends = np.unique(np.r_[a, b], return_inverse=True)
    a, b, root = ends[:len(a)], ends[len(a):], np.arange(len(nodes))
    while len(a):
        low = np.minimum(root[a], root[b])
        before = root.copy()
        for side in (root[a], root[b], a, b):
            np.minimum.at(root, side, low)
        root = root[root]
        if (root == before).all():
            break
    own = root != np.arange(len(nodes))
    return pd.DataFrame({"a": nodes[own].view(np.int64), "b": nodes[root[own]].view(np.int64)})


def near_links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links (a, b) that connect all fingerprints of column ``fp`` at most ``radius`` bits apart.

    ``fp`` holds distinct non-null numbers. Each link joins fingerprints that are
    connected by steps of at most ``radius`` bits, and no such connection is lost.
    """
    half, width = BITS // 2, max(6, min(16, (max(prints.count(), 1).bit_length() - 9) // 2))
    owned = [b for start in (0, half) for b in range(start, start + width)]  # a variant's owner: its low bits of each half
    owner = sum(1 << b for b in owned)
    near, far = _flips(radius)
    near_moves, far_moves = np.unique(near & np.uint64(owner)), np.unique(far & np.uint64(owner))
    every = np.union1d(near_moves, far_moves)
    as_array = lambda masks: F.array(*(F.lit(int(m)) for m in masks.view(np.int64)))
    signed = int(np.array(owner, np.uint64).view(np.int64))
    moves = F.when(F.bit_count("fp") % 2 == 1, as_array(every)).otherwise(as_array(near_moves)) if len(far) else as_array(near_moves)
    sent = prints.select("fp", F.explode(moves).alias("move")).select("fp", F.col("fp").bitwiseAND(signed).bitwiseXOR(F.col("move")).alias("owner"))

    def collide(fp: np.ndarray, key: np.ndarray) -> pd.DataFrame:
        move, odd = (fp & np.uint64(owner)) ^ key, np.bitwise_count(fp) % 2 == 1
        variants, values, close = [], [], []
        for m in np.unique(move):
            for masks, rows, is_near in ((near, move == m, True), (far, (move == m) & odd, False)):
                masks, own = masks[(masks & np.uint64(owner)) == m], fp[rows]
                variants.append((own[:, None] ^ masks[None, :]).ravel())
                values.append(np.repeat(own, len(masks)))
                close.append(np.full(len(own) * len(masks), is_near))
        return _forest(*_star(np.concatenate(variants), np.concatenate(values), np.concatenate(close), radius))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= ROWS_AT_ONCE:
                rows = pd.concat(held)
                last = rows["owner"].to_numpy() == rows["owner"].iloc[-1]  # its other rows may be in the next batch
                held = [rows[last]]
                if not last.all():
                    rows = rows[~last]
                    yield collide(rows["fp"].to_numpy().view(np.uint64), rows["owner"].to_numpy().view(np.uint64))
        if held:
            rows = pd.concat(held)
            yield collide(rows["fp"].to_numpy().view(np.uint64), rows["owner"].to_numpy().view(np.uint64))

    return sent.repartition("owner").sortWithinPartitions("owner").mapInPandas(run, "a long, b long")


def near_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3, radius: int = 3) -> DataFrame:
    """One row per document: ``id``, ``fp`` (signed), ``component_id`` (the smallest id in reach) and ``text_key``, the text's XXH64.

    Documents are linked when their fingerprints differ in at most ``radius`` bits.
    Null texts count as empty; documents without words have fingerprint 0 and
    are linked like any other. A repeated id gives a row each time. Null ids
    count only where a group has no other.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = cut(docs.select(F.col(id_col).alias("id"), with_fingerprint(text, width).alias("fp"), F.xxhash64(text).alias("text_key")))
    prints = rows.groupBy("fp").agg(F.min("id").alias("low"))
    linked = components(near_links(prints.select("fp"), radius))
    linked = linked.union(linked.select("root", "root").distinct()).toDF("fp", "root")
    grouped = prints.join(linked, "fp", "left").select("fp", "low", F.coalesce("root", "fp").alias("root"))
    lowest = grouped.groupBy("root").agg(F.min("low").alias("component_id"))
    return rows.join(grouped.join(lowest, "root").select("fp", "root", "component_id"), "fp").select("id", "fp", "component_id", "text_key", "root")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3, radius: int = 3) -> DataFrame:
    """Documents without their near copies: of each group one row with the smallest id stays, all columns kept.

    Where that id is repeated within the group, the text with the smallest hash
    stays; null ids stay only in groups without any other. An empty table stays empty.
    """
    first = F.min(F.struct(F.isnull("id"), "id", "text_key")).alias("first")
    kept = near_groups(docs, id_col, text_col, width, radius).groupBy("root").agg(first).select("first.id", "first.text_key")
    rows = docs.select(F.struct("*").alias("doc"))
    rows = rows.select("doc", F.col(f"doc.{id_col}").alias("own_id"), F.xxhash64(F.coalesce(f"doc.{text_col}", F.lit(""))).alias("own_key"))
    found = rows.join(kept, F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_key") == F.col("text_key")), "left_semi")
    copy = F.row_number().over(Window.partitionBy("own_id", "own_key").orderBy("own_key"))
    return found.withColumn("copy", copy).where("copy = 1").select("doc.*")
