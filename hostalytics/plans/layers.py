"""Writers of the layer tables, which have one place for each data folder; gold is partitioned by venue.

Every writer returns the table read back from storage, which also cuts the
plan's lineage for later steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(spark: SparkSession, df: DataFrame, name: str, folder: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table ``name`` under ``folder`` and read it back.

    The rows go to a new version folder that readers take up once it is complete,
    so a failed write changes nothing and a reader of the last version isn't disturbed.
    """
    versions = _versions(spark, f"{folder}/{name}", complete=False)
    path = f"{folder}/{name}/v{int(versions[-1][1:]) + 1 if versions else 1:06d}"
    w = df.write
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def read_layer(spark: SparkSession, name: str, folder: str) -> DataFrame | None:
    """The current version of a table, or None if it was never written."""
    versions = _versions(spark, f"{folder}/{name}")
    return spark.read.parquet(f"{folder}/{name}/{versions[-1]}") if versions else None


def write_bronze(spark: SparkSession, tables: dict[str, DataFrame], required: dict[str, list[str]],
                 folder: str) -> None:
    """One bronze snapshot per entity with its complete rows; incomplete rows go to a quarantine table."""
    from ..operators.quality import quarantine_split
    bad_all = None
    for name, df in tables.items():
        kept, bad = quarantine_split(df, required.get(name) or [df.columns[0]])
        write_table(spark, kept, name, folder)
        b = bad.select(F.lit(name).alias("table_name"), "reason", F.to_json(F.struct(*df.columns)).alias("row"))
        bad_all = b if bad_all is None else bad_all.unionByName(b)
    if bad_all is not None:
        write_table(spark, bad_all, "quarantine", folder)


def _versions(spark: SparkSession, path: str, complete: bool = True) -> list[str]:
    """Version folders of a table in order; a complete one has Spark's success marker."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    found = [st.getPath() for st in fs.listStatus(p) if st.isDirectory()]
    return sorted(v.getName() for v in found if v.getName()[1:].isdigit() and (not complete or fs.exists(jvm.org.apache.hadoop.fs.Path(v, "_SUCCESS"))))


def merge_by_key(spark: SparkSession, updates: DataFrame, name: str, folder: str, key: str) -> DataFrame:
    """Upsert ``updates`` into the table ``name`` by ``key``: new rows replace old rows of the same key."""
    old = read_layer(spark, name, folder)
    if old is not None:
        updates = old.select(*updates.columns).join(updates.select(key), key, "left_anti").unionByName(updates)
    return write_table(spark, updates, name, folder)


def export_table(df: DataFrame, folder: str, name: str, sample_rows: int = 20) -> None:
    """Write a table as Parquet and as CSV (array and struct columns as JSON text), plus a JSON sample."""
    df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    flat = df.select(*[F.to_json(F.col(c)).alias(c) if t.startswith(("array", "struct", "map")) else F.col(c)
                       for c, t in df.dtypes])
    flat.write.mode("overwrite").option("header", True).csv(f"{folder}/{name}.csv")
    df.limit(sample_rows).coalesce(1).write.mode("overwrite").json(f"{folder}/{name}_sample.json")
