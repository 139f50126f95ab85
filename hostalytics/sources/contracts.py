"""Reading untyped exports into a declared contract: CSV scan, type coercion and date-order inference.

Bad values become null instead of failing (``try_cast`` and ``try_to_*``), so
one malformed cell never stops a load; the columns a contract requires are
checked afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.parse import date_and_time

_TRUE = ["true", "1", "si", "sí", "yes", "y", "t"]
_FALSE = ["false", "0", "no", "n", "f"]


def scan_csv(spark: SparkSession, paths, sep: str = ",", header: bool = True) -> DataFrame:
    """Read CSV files as text columns, with a byte-order mark stripped from the first header name."""
    df = spark.read.option("header", header).option("sep", sep).option("multiLine", True).option(
        "escape", '"').option("encoding", "UTF-8").csv(paths)
    renamed = {c: c.lstrip("﻿").strip() for c in df.columns}
    return df.withColumnsRenamed({k: v for k, v in renamed.items() if k != v})


def _boolean(col: F.Column) -> F.Column:
    t = F.lower(F.trim(col.cast("string")))
    return F.when(t.isin(_TRUE), F.lit(True)).when(t.isin(_FALSE), F.lit(False))


def infer_day_first(df: DataFrame, col: str, hint: bool = True, by: str | None = None) -> F.Column:
    """Parse a text date both day-first and month-first; keep the reading with fewer failures.

    The counts are taken per value of ``by`` (for example the source file) when
    given, else over the table; a tie keeps ``hint``.
    """
    text = F.trim(F.col(col).cast("string"))
    dmy = F.coalesce(F.try_to_date(text, "d/M/yyyy"), F.try_to_date(text, "d-M-yyyy"), F.try_to_date(text, "yyyy-MM-dd"))
    mdy = F.coalesce(F.try_to_date(text, "M/d/yyyy"), F.try_to_date(text, "M-d-yyyy"), F.try_to_date(text, "yyyy-MM-dd"))
    bad_dmy, bad_mdy = (F.count_if(text.isNotNull() & day.isNull()) for day in (dmy, mdy))
    if by:
        bad_dmy, bad_mdy = (n.over(Window.partitionBy(by)) for n in (bad_dmy, bad_mdy))
    else:  # two counts of the whole table; a window without a key would gather its rows in one task
        bad_dmy, bad_mdy = map(F.lit, df.agg(bad_dmy, bad_mdy).first())
    use_dmy = (bad_dmy < bad_mdy) | ((bad_dmy == bad_mdy) & F.lit(hint))
    return F.when(use_dmy, dmy).otherwise(mdy)


def coerce_contract(df: DataFrame, schema: T.StructType, required=(), day_first: bool = True,
                    datetime_pairs: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Cast every contract column, adding absent ones as null; failures become null.

    Booleans accept true/false, 1/0, sí/si/no; dates accept day-first text; each
    ``datetime_pairs`` entry builds a timestamp from a date and a time column
    (time defaulting to 00:00). Raises if a required column is missing or all null.
    """
    cols = []
    for f in schema.fields:
        if f.name not in df.columns:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        c = F.col(f.name)
        if isinstance(f.dataType, T.BooleanType):
            cols.append(_boolean(c).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            text = F.trim(c.cast("string"))
            fmt = ["d/M/yyyy", "yyyy-MM-dd", "M/d/yyyy"] if day_first else ["M/d/yyyy", "yyyy-MM-dd", "d/M/yyyy"]
            cols.append(F.coalesce(*[F.try_to_date(text, p) for p in fmt]).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            cols.append(F.nullif(F.trim(c.cast("string")), F.lit("")).alias(f.name))
        else:
            num = F.regexp_replace(F.trim(c.cast("string")), ",", ".")
            cols.append(num.try_cast(f.dataType).alias(f.name))
    out = df.select(*cols)
    for name, (d, t) in (datetime_pairs or {}).items():
        out = out.withColumn(name, date_and_time(F.col(d), F.col(t)))
    if required:
        missing = [r for r in required if r not in df.columns]
        if missing:
            raise ValueError(f"required columns missing: {missing}")
        counts = out.agg(*[F.count(r).alias(r) for r in required]).first().asDict()
        empty = [r for r, n in counts.items() if n == 0]
        if empty:
            raise ValueError(f"required columns without any valid value: {empty}")
    return out
