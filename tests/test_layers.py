"""Layer tables keep one place: later runs replace, merge into or resume what earlier runs wrote."""

from __future__ import annotations

from pyspark.sql import functions as F
from hostalytics.plans.layers import merge_by_key, read_layer, write_table


def test_tables_are_replaced_and_merged(spark, tmp_path):
    folder = str(tmp_path)
    assert read_layer(spark, "t", folder) is None
    first = write_table(spark, spark.range(3), "t", folder)
    write_table(spark, spark.range(5), "t", folder)
    assert first.count() == 3 and read_layer(spark, "t", folder).count() == 5
    (tmp_path / "t" / "v000003").mkdir()  # what a failed write leaves behind
    assert read_layer(spark, "t", folder).count() == 5
    merged = merge_by_key(spark, spark.range(4, 7).withColumn("x", F.lit(1)).select("id"), "t", folder, "id")
    assert sorted(r.id for r in merged.collect()) == list(range(7)) and read_layer(spark, "t", folder).count() == 7
