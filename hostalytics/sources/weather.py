"""Weather exports stored one text line per row: split each file into its blocks.

A file holds two preamble lines, an hourly block and a daily block, each block
opened by a header line starting with ``time``. The position of the two
header lines is found with one aggregate per file and joined back, so lines
are never sorted or gathered per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAILY_FIELDS = ["temperature_mean", "temperature_max", "temperature_min", "precipitation_mm", "rain_mm",
                "precipitation_hours", "wind_speed_max", "sunshine_s"]
HOURLY_FIELDS = ["temperature_2m", "weather_code", "rain_mm"]


def _file_blocks(lines: DataFrame) -> DataFrame:
    is_header = F.col("line").startswith("time")
    return lines.groupBy("source_file").agg(
        F.count_if(is_header).alias("n_blocks"),
        F.min(F.when(is_header, F.col("line_no"))).alias("h1"),
        F.max(F.when(is_header, F.col("line_no"))).alias("h2"),
    )


def weather_errors(lines: DataFrame) -> DataFrame:
    """Files that do not hold exactly two blocks, with an error message."""
    return _file_blocks(lines).filter(F.col("n_blocks") != 2).select(
        "source_file", F.concat(F.lit("expected 2 blocks starting with 'time', found "),
                                F.col("n_blocks").cast("string")).alias("error"))


def _block_rows(lines: DataFrame, which: int) -> DataFrame:
    blocks = _file_blocks(lines).filter(F.col("n_blocks") == 2)
    j = lines.join(blocks, "source_file")
    if which == 1:
        cond = (F.col("line_no") > F.col("h1")) & (F.col("line_no") < F.col("h2"))
    else:
        cond = F.col("line_no") > F.col("h2")
    rows = j.filter(cond & (F.trim("line") != ""))
    return rows.withColumn("_f", F.split("line", ",", -1))


def _field(i: int, cast: str) -> F.Column:
    v = F.trim(F.get(F.col("_f"), i))
    return F.nullif(v, F.lit("")).try_cast(cast)


def _latest_file_wins(df: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    best = F.max_by(F.struct(*cols), F.col("source_file")).alias("_b")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_b.{c}").alias(c) for c in cols])


def weather_daily(lines: DataFrame) -> DataFrame:
    """Typed daily rows per (venue_id, date); the greatest source file wins a repeated day."""
    rows = _block_rows(lines, 2)
    typed = rows.select(
        "venue_id", "source_file", _field(0, "date").alias("date"),
        *[_field(i + 1, "double").alias(n) for i, n in enumerate(DAILY_FIELDS)])
    typed = typed.filter(F.col("date").isNotNull())
    out = _latest_file_wins(typed, ["venue_id", "date"], DAILY_FIELDS)
    return out.withColumn("sunshine_h", F.col("sunshine_s") / 3600.0)


def weather_hourly(lines: DataFrame) -> DataFrame:
    """Typed hourly rows per (venue_id, ts); the greatest source file wins a repeated hour."""
    rows = _block_rows(lines, 1)
    ts = F.try_to_timestamp(F.trim(F.get(F.col("_f"), 0)), F.lit("yyyy-MM-dd'T'HH:mm")).cast("timestamp_ntz")
    typed = rows.select(
        "venue_id", "source_file", ts.alias("ts"),
        _field(1, "double").alias("temperature_2m"),
        _field(2, "double").cast("int").alias("weather_code"),
        _field(3, "double").alias("rain_mm"))
    typed = typed.filter(F.col("ts").isNotNull())
    return _latest_file_wins(typed, ["venue_id", "ts"], HOURLY_FIELDS)
