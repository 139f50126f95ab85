"""Exact duplicates: texts are partitioned by length and content hash, and each partition's owners live in radix tries."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class RadixTrie:
    """Compressed radix trie over byte strings; ``slot`` gives the terminal node of a string, made if it is new."""

    __slots__ = ("edges", "value")

    def __init__(self) -> None:
        self.edges: dict[int, tuple[bytes, RadixTrie]] = {}
        self.value = None

    def slot(self, key: bytes) -> RadixTrie:
        node, at = self, 0
        while at < len(key):
            label, child = node.edges.get(key[at], (b"", None))
            if child is None:
                child = node.edges[key[at]] = (key[at:], RadixTrie())
                return child[1]
            if not key.startswith(label, at):
                n = _common(label, key[at:at + len(label)])
                fork = RadixTrie()
                fork.edges[label[n]] = (label[n:], child)
                node.edges[key[at]] = (label[:n], fork)
                label, child = label[:n], fork
            node, at = child, at + len(label)
        return node


def _common(a: bytes, b: bytes) -> int:
    """Length of the common prefix, by bisection."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        mid = (low + high + 1) // 2
        low, high = (mid, high) if a[low:mid] == b[low:mid] else (low, mid - 1)
    return low


def _later(row: pa.RecordBatch, i: int, other: pa.RecordBatch, j: int, id_col: str, largest: bool) -> bool:
    """Whether row i goes before row j as the owner of their common text."""
    (a,), (b,) = (x.column("doc").slice(k, 1).to_pylist() for x, k in ((row, i), (other, j)))
    x, y = a[id_col], b[id_col]
    if x == y:
        return repr(a) < repr(b)
    return y is None or x is not None and (x > y if largest else x < y)


def _owners(id_col: str, text_col: str, largest: bool, grouped: bool):
    """Arrow function that leaves one row per distinct text of each batch, or of each (n_bytes, digest) if the rows come grouped."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, group, open_ = RadixTrie(), None, []  # a trie's terminals hold [batch, row, copies]
        for batch in batches:
            done = []
            texts = batch.column("doc").field(text_col).cast(pa.binary()).to_pylist()
            ids = batch.column("doc").field(id_col).to_pylist()
            copies = batch.column("copies").to_pylist()
            keys = zip(batch.column("n_bytes").to_pylist(), batch.column("digest").to_pylist()) if grouped else [None] * len(texts)
            for i, (key, text) in enumerate(zip(keys, texts)):
                if key != group:  # no later row can equal one of this subtree, so it is let go
                    done += open_
                    trie, group, open_ = RadixTrie(), key, []
                slot = trie.slot(text or b"")
                if slot.value is None:
                    slot.value = [batch, i, copies[i], ids[i]]
                    open_.append(slot.value)
                    continue
                owner = slot.value
                owner[2] += copies[i]
                x, y = ids[i], owner[3]
                if x == y and _later(batch, i, owner[0], owner[1], id_col, largest) or x != y and (y is None or x is not None and (x > y if largest else x < y)):
                    owner[0], owner[1], owner[3] = batch, i, x
            if not grouped:
                done, trie, open_ = open_, RadixTrie(), []
            yield from _emit(done, batch)
            for owner in open_:  # the open subtree keeps its rows, not their whole batch
                owner[0], owner[1] = owner[0].take(pa.array([owner[1]])) if owner[0].num_rows > 1 else owner[0], 0
        yield from _emit(open_, None)

    return run


def _emit(owners: list, batch: pa.RecordBatch | None) -> Iterator[pa.RecordBatch]:
    here = [o for o in owners if o[0] is batch]
    parts = [(batch, [o[1] for o in here], [o[2] for o in here])] if here else []
    parts += [(o[0], [o[1]], [o[2]]) for o in owners if o[0] is not batch]
    for source, rows, copies in parts:
        taken = source.take(pa.array(rows, pa.int64()))
        columns = [pa.array(copies, pa.int64()) if name == "copies" else taken.column(name) for name in taken.schema.names]
        yield pa.RecordBatch.from_arrays(columns, names=taken.schema.names)


def distinct_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """One row per distinct text: ``doc`` (the owner's whole row), ``n_bytes``, ``digest`` (SHA-256, hex) and ``copies``.

    The owner is the row with the smallest or largest id; null ids come last, and
    rows with the same id are told apart by their other columns. Null texts
    count as empty. Copies are merged in each task before the shuffle, so a text
    that a third of all rows share arrives as a few rows.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep is 'smallest' or 'largest'")
    rows = docs.select(F.struct("*").alias("doc"))
    text = F.coalesce(F.col(f"doc.{text_col}"), F.lit(""))
    rows = rows.select("doc", F.octet_length(text).alias("n_bytes"), digest(text).alias("digest"), F.lit(1).cast("long").alias("copies"))
    rows = rows.mapInArrow(_owners(id_col, text_col, keep == "largest", grouped=False), rows.schema)
    rows = rows.repartition("n_bytes", "digest").sortWithinPartitions("n_bytes", "digest")
    return rows.mapInArrow(_owners(id_col, text_col, keep == "largest", grouped=True), rows.schema)


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """The documents without exact copies: one whole row per distinct text."""
    return distinct_texts(docs, id_col, text_col, keep).select("doc.*")


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """One row per document, dropped ones too: ``id``, ``keep_id``, ``group_size``, ``kept`` and ``digest``.

    If a row is repeated with its id, one of the repeats is kept.
    """
    owners = distinct_texts(docs, id_col, text_col, keep).where("copies > 1").select("digest", F.col(f"doc.{id_col}").alias("owner"), "copies")
    own = docs.select(F.col(id_col).alias("id"), digest(F.coalesce(F.col(text_col), F.lit(""))).alias("digest"))
    own = own.groupBy("id", "digest").agg(F.count("*").alias("repeats"))
    joined = own.join(owners, "digest", "left")
    keep_id = F.when(F.isnotnull("copies"), F.col("owner")).otherwise(F.col("id"))
    rows = joined.select("id", keep_id.alias("keep_id"), F.coalesce("copies", F.lit(1)).alias("group_size"), "digest",
                         F.explode(F.sequence(F.lit(1).cast("long"), "repeats")).alias("repeat"))
    kept = F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("repeat") == 1)
    return rows.select("id", "keep_id", "group_size", kept.alias("kept"), "digest")


def digest(text: Column) -> Column:
    return F.sha2(text.cast(T.BinaryType()), 256)
