"""Connected components of a link table, and cutting of long plans at the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostalytics.session import run_dir, work_dir


def cut(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from there, so that a lost executor costs no recomputation."""
    work_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Like ``cut``, but as a compressed table, for results that take much room."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """Map every node of the links (a, b) to the smallest node that it is connected with.

    Returns (node, root) for all nodes that are not their own root. Links may
    repeat, point either way or join a node to itself. Alternating large-star and
    small-star steps shrink each component to a star; every step is a grouped
    minimum and an equi-join, so no task holds a component.
    """
    edges = cut(_down(links.select("a", "b")))
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = _down(both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = cut(_down(small.union(low)))


def _down(links: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller node."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
