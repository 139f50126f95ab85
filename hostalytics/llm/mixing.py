"""Mixing of document sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hostalytics.llm.components import cut

#: Hash slots of each size class: a source's documents are ranked slot by slot, so that no task ranks a whole source.
SLOTS = 256


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; null texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), total: float = 1.5, most: float = 2.0) -> DataFrame:
    """Target size of each source: ``sizes`` (source, source_size) gains ``target``.

    Sources in code-point order, null last, take the weights in turn and share
    ``total`` times the sum of all sizes by them. No target exceeds ``most`` times
    its source's size; what is above goes to the others by weight. That is the
    same as one common level L with target = min(most * size, weight * L), which is
    found here from running sums over the sources in order of size to weight.
    """
    place = F.row_number().over(Window.orderBy(F.isnull("source"), "source")) - 1
    rows = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int")))
    rows = rows.withColumn("limit", most * F.col("source_size"))
    earlier = Window.orderBy(F.col("limit") / F.col("weight"), F.isnull("source"), "source").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    left = total * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    level = left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0)))
    rows = rows.withColumn("level", level).withColumn("fits", F.col("limit") >= F.col("weight") * F.col("level"))
    final = F.min(F.when(F.col("fits"), F.struct(F.col("limit") / F.col("weight"), "level"))).over(everything)["level"]
    target = F.least("limit", F.coalesce(F.col("weight") * final, F.col("limit")))
    return rows.select("source", "source_size", target.alias("target"))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 7, **shares) -> DataFrame:
    """How often the mix takes each document: ``id``, ``text_key``, ``source``, ``size``, ``source_size``, ``target`` and ``copies``.

    Within a source every document is expected target / source_size times. The
    expected copies are summed along the source, ordered by size class, from one
    random offset that ``seed`` fixes, and a document is taken once for each whole number
    that the sum passes. Sizes are words; null and empty texts have size 0. Null
    sources are one source, and repeated rows are documents of their own. Reruns
    agree. Keywords go to ``source_targets``.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(text).alias("size"), F.xxhash64(text).alias("text_key"))
    size_class = F.floor(8 * F.log2(F.col("size") + 1))
    rows = cut(rows.withColumn("class", size_class).withColumn("slot", F.pmod(F.xxhash64("id", "text_key"), F.lit(SLOTS))))
    slots = rows.groupBy("source", "class", "slot").agg(F.count("*").alias("n"), F.sum("size").alias("words"))
    targets = source_targets(slots.groupBy("source").agg(F.sum("words").alias("source_size")), **shares)
    before = F.sum("n").over(Window.partitionBy("source").orderBy("class", "slot").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")
    slots = slots.withColumn("before", before).alias("s").join(targets.alias("t"), F.expr("s.source <=> t.source"))
    slots = slots.select("s.source", "class", "slot", "before", "source_size", "target")
    here = F.row_number().over(Window.partitionBy("source", "class", "slot").orderBy("size", "id", "text_key"))
    same = F.expr("r.source <=> s.source and r.class = s.class and r.slot = s.slot")
    ranked = rows.withColumn("here", here).alias("r").join(slots.alias("s"), same)
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("r.source", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    passed = lambda rank: F.floor(offset + share * rank)
    rank = F.col("before") + F.col("here")
    return ranked.select("id", "text_key", "r.source", "size", "source_size", "target", (passed(rank) - passed(rank - 1)).alias("copies"))


def take_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 7, **shares) -> DataFrame:
    """The documents of the mix, all columns kept; one that is taken twice comes as two rows."""
    taken = mix(docs, id_col, text_col, source_col, seed, **shares).groupBy("id", "text_key", "source").agg(F.sum("copies").alias("copies"), F.count("*").alias("rows"))
    rows = docs.select(F.struct("*").alias("doc"))
    text, key = F.coalesce(F.col(f"doc.{text_col}"), F.lit("")), ["id", "text_key", "source"]
    rows = rows.select("doc", F.col(f"doc.{id_col}").alias("id"), F.xxhash64(text).alias("text_key"), F.col(f"doc.{source_col}").alias("source"))
    same = F.expr("r.id <=> t.id and r.text_key = t.text_key and r.source <=> t.source")
    # Rows that agree in all three share their copies: the first ones take what doesn't divide evenly.
    place = F.row_number().over(Window.partitionBy(*(f"r.{c}" for c in key)).orderBy(F.lit(0)))
    joined = rows.alias("r").join(taken.where("copies > 0").alias("t"), same).withColumn("place", place)
    copies = F.floor(F.col("copies") / F.col("rows")) + (F.col("place") <= F.col("copies") % F.col("rows")).cast("int")
    return joined.withColumn("own", copies).where("own > 0").select("doc", F.explode(F.sequence(F.lit(1), F.col("own").cast("int")))).select("doc.*")
