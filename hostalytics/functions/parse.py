"""Parsers for the text fields of the exports, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def time_of_day(col: Column) -> Column:
    """'HH:MM' or 'HH:MM:SS' as 'HH:MM:SS'; null or unparsable gives '00:00:00'."""
    t = F.trim(col)
    full = F.when(t.rlike(r"^\d{1,2}:\d{2}$"), F.concat(t, F.lit(":00"))).when(
        t.rlike(r"^\d{1,2}:\d{2}:\d{2}$"), t)
    padded = F.when(full.isNotNull(), F.lpad(full, 8, "0"))
    valid = F.try_to_timestamp(F.concat(F.lit("2000-01-01 "), padded), F.lit("yyyy-MM-dd HH:mm:ss"))
    return F.when(valid.isNotNull(), padded).otherwise(F.lit("00:00:00"))


def date_and_time(date_col: Column, time_col: Column) -> Column:
    """Combine a date and a time-of-day text into a zone-less timestamp."""
    return F.to_timestamp_ntz(
        F.concat(F.date_format(date_col, "yyyy-MM-dd"), F.lit(" "), time_of_day(time_col)),
        F.lit("yyyy-MM-dd HH:mm:ss"))


def spanish_number(col: Column) -> Column:
    """'1.234,56' -> 1234.56; anything else -> null."""
    t = F.trim(col)
    clean = F.regexp_replace(F.regexp_replace(t, r"\.", ""), ",", ".")
    return F.when(t.rlike(r"^-?\d{1,3}(\.\d{3})*(,\d+)?$|^-?\d+(,\d+)?$"), clean.try_cast("double"))


SPANISH_AMOUNT = r"-?\d{1,3}(?:\.\d{3})*,\d{2}"


def price_band(col: Column) -> Column:
    """'30-40 €' -> (30, 40, 35); 'Más de N €' -> (N, 1.25 N, mean); else nulls."""
    t = F.lower(F.coalesce(col, F.lit("")))
    rng = F.regexp_extract(t, r"(\d+(?:[.,]\d+)?)\s*[-–]\s*(\d+(?:[.,]\d+)?)", 1)
    rng_hi = F.regexp_extract(t, r"(\d+(?:[.,]\d+)?)\s*[-–]\s*(\d+(?:[.,]\d+)?)", 2)
    more = F.regexp_extract(t, r"m[aá]s de\s*(\d+(?:[.,]\d+)?)", 1)
    lo_r = F.nullif(F.regexp_replace(rng, ",", "."), F.lit("")).try_cast("double")
    hi_r = F.nullif(F.regexp_replace(rng_hi, ",", "."), F.lit("")).try_cast("double")
    lo_m = F.nullif(F.regexp_replace(more, ",", "."), F.lit("")).try_cast("double")
    lo = F.coalesce(lo_r, lo_m)
    hi = F.when(lo_r.isNotNull(), hi_r).otherwise(lo_m * 1.25)
    return F.struct(lo.alias("price_min"), hi.alias("price_max"), ((lo + hi) / 2).alias("price_mid"))


def relative_days(col: Column) -> Column:
    """'hace N días/semanas/meses/años' (un, una = 1) -> days back; else null."""
    t = F.lower(F.trim(F.coalesce(col, F.lit(""))))
    m = r"hace\s+(\d+|un|una)\s+(d[ií]as?|semanas?|mes(?:es)?|a[ñn]os?)"
    n_txt = F.regexp_extract(t, m, 1)
    unit = F.regexp_extract(t, m, 2)
    n = F.when(n_txt.isin("un", "una"), F.lit(1)).otherwise(F.nullif(n_txt, F.lit("")).try_cast("int"))
    mult = (F.when(unit.startswith("d"), 1).when(unit.startswith("sem"), 7)
            .when(unit.startswith("mes"), 30).when(unit.startswith("a"), 365))
    return n * mult


def author_profile(col: Column) -> Column:
    """'Local Guide · 171 reseñas · 745 fotos' -> (true, 171, 745)."""
    t = F.coalesce(col, F.lit(""))
    reviews = F.nullif(F.regexp_extract(t, r"(\d+)\s*(?:reseñas?|contribuci[oó]n(?:es)?)", 1), F.lit(""))
    photos = F.nullif(F.regexp_extract(t, r"(\d+)\s*fotos?", 1), F.lit(""))
    return F.struct(
        t.contains("Local Guide").alias("is_local_guide"),
        reviews.try_cast("bigint").alias("author_n_reviews"),
        photos.try_cast("bigint").alias("author_n_photos"))


def split_list(col: Column) -> Column:
    """Comma-separated list, trimmed, empties dropped; null gives []."""
    parts = F.split(F.coalesce(col, F.lit("")), ",")
    return F.filter(F.transform(parts, lambda x: F.trim(x)), lambda x: x != "")
