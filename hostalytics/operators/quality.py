"""Data-quality operators: audits, null profiles, outlier rules, key checks and imputation.

Wide statistics are computed in one aggregate per table; per-column results
are unpivoted afterwards, so a table is scanned once per statistic pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.layout import spread
from ..functions.stats import adjusted_skew, weekday0
from ..functions.text import alnum_key


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _table_profile(name: str, df: DataFrame, date_col: str | None, required: list[str] | None) -> DataFrame:
    """One row of statistics per table, from the table grouped by all its columns.

    Grouping by every column gives the distinct rows with their multiplicity,
    so row counts, extra copies, null counts and date ranges come from one
    aggregation pass. Most rows have no copies, so they are dealt out before they
    are grouped: a task that groups a whole input file would hold nearly all its rows.
    Counting a stored table first reads no columns, and bounds the rows of a task.
    """
    cols = df.columns
    # Spark normalises floating-point columns for grouping and would deal the rows out again if they were among these.
    exact = [c for c, kind in df.dtypes if kind not in ("double", "float")]
    g = spread(df, exact or cols, df.count()).groupBy(*cols).agg(F.count("*").alias("_c"))
    c = F.col("_c")
    quarantine = F.lit(False)
    for q in (required or []):
        quarantine = quarantine | F.col(q).isNull()
    date_aggs = [F.min(date_col).alias("min_date"), F.max(date_col).alias("max_date")] if date_col else [
        F.lit(None).cast("date").alias("min_date"), F.lit(None).cast("date").alias("max_date")]
    stats = g.agg(
        F.coalesce(F.sum(c), F.lit(0)).alias("n_rows"),
        F.coalesce(F.sum(c - 1), F.lit(0)).alias("duplicate_rows"),
        F.coalesce(F.sum(F.when(quarantine, c)), F.lit(0)).alias("quarantined"),
        *[F.coalesce(F.sum(F.when(F.col(x).isNull(), c)), F.lit(0)).alias(f"_n{i}") for i, x in enumerate(cols)],
        *date_aggs)
    cands = F.array(*[F.struct(F.col(f"_n{i}").alias("n"), F.lit(-i).alias("p"), F.lit(x).alias("c"))
                      for i, x in enumerate(cols)])
    best = F.array_max(cands)
    return stats.select(
        F.lit(name).alias("table_name"), F.col("n_rows").cast("bigint").alias("n_rows"),
        F.lit(len(cols)).alias("n_columns"),
        F.coalesce(F.round(F.try_divide(100.0 * best["n"], F.col("n_rows")), 2), F.lit(0.0)).alias("max_null_pct"),
        best["c"].alias("worst_column"), F.col("duplicate_rows").cast("bigint").alias("duplicate_rows"),
        "min_date", "max_date", F.col("quarantined").cast("bigint").alias("quarantined"))


def audit_tables(tables: dict[str, tuple[DataFrame, str | None]]) -> DataFrame:
    """Rows, columns, worst null share, extra exact copies and date range of each table."""
    return _union([_table_profile(name, df, date_col, None).drop("quarantined")
                   for name, (df, date_col) in tables.items()])


def bronze_audit(tables: dict[str, DataFrame], required: dict[str, list[str]],
                 date_columns: dict[str, str | None]) -> DataFrame:
    """Per raw table: rows, rows quarantined for a missing required value, extra copies and date range."""
    frames = []
    for name, df in tables.items():
        req = required.get(name) or [df.columns[0]]
        p = _table_profile(name, df, date_columns.get(name), req)
        frames.append(p.select("table_name", F.col("n_rows").alias("rows"), "quarantined",
                               F.col("duplicate_rows").alias("duplicates"), "min_date", "max_date"))
    return _union(frames)


def quarantine_split(df: DataFrame, required: list[str]):
    """Split rows into (kept, quarantined with a reason naming the first missing column)."""
    missing = None
    for c in required:
        missing = F.when(F.col(c).isNull(), F.lit(f"missing {c}")) if missing is None else \
            missing.when(F.col(c).isNull(), F.lit(f"missing {c}"))
    reason = missing.otherwise(F.lit(None))
    tagged = df.withColumn("_reason", reason)
    kept = tagged.filter(F.col("_reason").isNull()).drop("_reason")
    bad = tagged.filter(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return kept, bad


def prune_columns(df: DataFrame, threshold: float = 70.0) -> DataFrame:
    """Null share and distinct count per column, and whether the column should be dropped."""
    cols = df.columns
    aggs = [F.count("*").alias("_rows")]
    for i, c in enumerate(cols):
        aggs += [F.count_if(F.col(c).isNull()).alias(f"_n{i}"), F.count_distinct(c).alias(f"_d{i}")]
    wide = df.agg(*aggs)
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls"),
                                         F.col(f"_d{i}").alias("n_distinct")) for i, c in enumerate(cols)]))
    long = wide.select("_rows", stack.alias("s")).select("_rows", "s.*")
    pct = F.coalesce(F.try_divide(100.0 * F.col("nulls"), F.col("_rows")), F.lit(0.0))
    drop = (pct > threshold) | (F.col("n_distinct") <= 1)
    reason = (F.when(F.col("n_distinct") == 0, "all_null").when(F.col("n_distinct") == 1, "constant")
              .when(pct > threshold, "sparse"))
    return long.select("column_name", pct.alias("null_pct"), "n_distinct", drop.alias("drop"), reason.alias("reason"))


def missing_pattern(df: DataFrame) -> DataFrame:
    """Pearson correlation between the null indicators of every ordered pair of partly-null columns."""
    cols = df.columns
    counts = df.agg(F.count("*").alias("_rows"), *[F.count(c).alias(c) for c in cols]).first().asDict()
    rows = counts.pop("_rows")
    partly = [c for c in cols if 0 < counts[c] < rows]
    ind = df.select(*[F.col(c).isNull().cast("double").alias(c) for c in partly])
    pairs = [(a, b) for a in partly for b in partly if a < b]
    if not pairs:
        return df.sparkSession.createDataFrame([], "col_a string, col_b string, corr double")
    wide = ind.agg(*[F.corr(a, b).alias(f"{a}|{b}") for a, b in pairs])
    both = [F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"`{a}|{b}`").alias("corr"))
            for a, b in pairs] + \
           [F.struct(F.lit(b).alias("col_a"), F.lit(a).alias("col_b"), F.col(f"`{a}|{b}`").alias("corr"))
            for a, b in pairs]
    return wide.select(F.explode(F.array(*both)).alias("s")).select("s.*")


def frequency_profile(df: DataFrame, columns=("status", "shift", "origin", "zone", "reservation_type")) -> DataFrame:
    """Count and share of every non-null value of the given categorical columns."""
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                                         for c in columns])).alias("s")).select("s.*").filter(F.col("value").isNotNull())
    g = long.groupBy("column_name", "value").agg(F.count("*").alias("n"))
    return g.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("column_name")))


def outlier_stats(df: DataFrame, value: str, keys: list[str]) -> DataFrame:
    """Statistics of the robust outlier rule per key: n, mean, std, skew, median, quartiles."""
    x = F.col(value)
    return df.filter(x.isNotNull()).groupBy(*keys).agg(
        F.count(x).alias("n"), F.avg(x).alias("_mean"), F.stddev_samp(x).alias("_std"),
        adjusted_skew(x).alias("skew"), F.median(x).alias("median"),
        F.percentile(x, 0.25).alias("q1"), F.percentile(x, 0.75).alias("q3"))


def outlier_flag(value: str) -> F.Column:
    """Both a skew-aware robust rule and a 3-IQR fence; expects the columns of ``outlier_stats`` and mad."""
    x = F.col(value)
    z = F.try_divide(x - F.col("_mean"), F.col("_std"))
    mad = F.when(F.col("mad") == 0, F.lit(0.01)).otherwise(F.col("mad"))
    robust = F.abs(x - F.col("median")) / (mad / 0.6745)
    skewed = F.coalesce(F.abs(F.col("skew")) >= 1, F.lit(False))
    rule_a = F.when(~skewed, F.coalesce(F.abs(z) > 3, F.lit(False))).otherwise(robust > 8)
    iqr = F.col("q3") - F.col("q1")
    rule_b = (x < F.col("q1") - 3 * iqr) | (x > F.col("q3") + 3 * iqr)
    return F.coalesce(rule_a & rule_b, F.lit(False))


def _with_mad(df: DataFrame, value: str, keys: list[str]) -> DataFrame:
    st = outlier_stats(df, value, keys)
    j = df.filter(F.col(value).isNotNull()).join(st, keys)
    mad = j.groupBy(*keys).agg(F.median(F.abs(F.col(value) - F.col("median"))).alias("mad"))
    return j.join(mad, keys), st.join(mad, keys)


def robust_outliers(tickets: DataFrame, value: str = "document_total", keys=("venue_id",)) -> DataFrame:
    """Per key: statistics of the robust rule and the number of values it turns into outliers."""
    keys = list(keys)
    rows, st = _with_mad(tickets, value, keys)
    n_out = rows.groupBy(*keys).agg(F.count_if(outlier_flag(value)).alias("n_outliers"))
    return st.join(n_out, keys).select(*keys, "n", "skew", "median", "mad", "q1", "q3", "n_outliers")


def nulled_outliers(df: DataFrame, value: str, keys: list[str]) -> DataFrame:
    """``df`` with outlier values of ``value`` set to null, by the robust rule per key."""
    rows, _ = _with_mad(df, value, keys)
    flagged = rows.select(*df.columns, outlier_flag(value).alias("_out"))
    kept_null = df.filter(F.col(value).isNull()).withColumn("_out", F.lit(False))
    both = flagged.unionByName(kept_null)
    return both.withColumn(value, F.when(F.col("_out"), F.lit(None)).otherwise(F.col(value))).drop("_out")


def flag_outliers(master: DataFrame, columns=("revenue", "n_tickets", "avg_ticket", "covers_completed",
                                               "precipitation_mm", "sunshine_h"),
                  zero_share: float = 0.6, quantile: float = 0.999) -> DataFrame:
    """Flag values above the 99.9th percentile in columns where the robust rule finds outliers."""
    long = master.select("venue_id", "date", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns])).alias("s")
    ).select("venue_id", "date", "s.*").filter(F.col("value").isNotNull())
    rows, st = _with_mad(long, "value", ["column_name"])
    per_col = rows.groupBy("column_name").agg(
        F.count_if(outlier_flag("value")).alias("_n_out"),
        F.avg((F.col("value") == 0).cast("double")).alias("_zeros"),
        F.percentile("value", quantile).alias("_p"))
    ok = per_col.filter((F.col("_zeros") <= zero_share) & (F.col("_n_out") > 0))
    j = long.join(F.broadcast(ok), "column_name")
    return j.filter(F.col("value") > F.col("_p")).select("column_name", "venue_id", "date", "value")


def merge_category_variants(named: DataFrame) -> DataFrame:
    """Map spelling variants of (column_name, value) rows to their most frequent spelling."""
    v = named.filter(F.col("value").isNotNull()).withColumn("_k", alnum_key(F.col("value")))
    g = v.groupBy("column_name", "_k", "value").agg(F.count("*").alias("n"))
    canon = g.groupBy("column_name", "_k").agg(
        F.min(F.struct((-F.col("n")).alias("m"), F.col("value").alias("v"))).getField("v").alias("canonical"))
    return g.join(canon, ["column_name", "_k"]).select("column_name", "value", "canonical", "n")


def detect_closed_days(tickets: DataFrame, relative: float = 0.10) -> DataFrame:
    """Weekdays on which each venue is usually closed, from ticket activity on active dates."""
    d = tickets.groupBy("venue_id", weekday0(F.col("ticket_date")).alias("weekday")).agg(
        F.count_distinct("ticket_date").alias("active_dates"), F.count("*").alias("_rows"))
    d = d.withColumn("mean_rows", F.col("_rows") / F.col("active_dates"))
    overall = F.avg("mean_rows").over(Window.partitionBy("venue_id"))
    return d.select("venue_id", F.col("weekday").cast("int").alias("weekday"), "active_dates", "mean_rows",
                    (F.col("mean_rows") < relative * overall).alias("closed"))


def orphan_keys(sales: DataFrame, catalog: DataFrame, tips: DataFrame, tickets: DataFrame) -> DataFrame:
    """Child keys missing from their parent: sold articles and tipped documents."""
    s = sales.filter(F.col("article_code").isNotNull())
    art = s.join(catalog.select("article_code"), "article_code", "left_anti").groupBy("venue_id", "article_code").agg(
        F.count("*").alias("n_rows"))
    art = art.groupBy("article_code").agg(F.sum("n_rows").alias("n_rows"),
                                          F.lit(None).cast("bigint").alias("venue_id"))
    art = art.select(F.lit("article").alias("check"), "venue_id", F.col("article_code").cast("string").alias("key"),
                     "n_rows")
    t = tips.withColumn("document_id", F.trim("document_id")).filter(
        ~F.upper(F.col("document_id")).startswith("TOTAL"))
    tk = tickets.select("venue_id", "document_id").distinct()
    doc = t.join(tk, ["venue_id", "document_id"], "left_anti").groupBy("venue_id", "document_id").agg(
        F.count("*").alias("n_rows"))
    doc = doc.select(F.lit("tip_document").alias("check"), "venue_id", F.col("document_id").alias("key"), "n_rows")
    return art.unionByName(doc)


def compare_key_sets(catalog: DataFrame, sales: DataFrame) -> DataFrame:
    """Article codes of the catalogue against those sold and those on the menu."""
    cat = catalog.select("article_code", F.lit(True).alias("in_catalog"),
                         F.coalesce("on_menu", F.lit(False)).alias("in_menu")).groupBy("article_code").agg(
        F.max("in_catalog").alias("in_catalog"), F.max("in_menu").alias("in_menu"))
    sold = sales.filter(F.col("article_code").isNotNull()).select("article_code").distinct().withColumn(
        "in_sold", F.lit(True))
    j = cat.join(sold, "article_code", "full")
    inc = F.coalesce("in_catalog", F.lit(False))
    ins = F.coalesce("in_sold", F.lit(False))
    cls = F.when(inc & ins, "both").when(inc, "catalog_only").otherwise("sold_only")
    return j.select("article_code", inc.alias("in_catalog"), ins.alias("in_sold"),
                    F.coalesce("in_menu", F.lit(False)).alias("in_menu"), cls.alias("class"))


def impute_values(weather: DataFrame, bookings: DataFrame,
                  weather_columns=("temperature_mean", "precipitation_mm", "sunshine_s")) -> DataFrame:
    """Weather nulls filled with the venue median (4 places); null booking zones with the venue's mode."""
    med = weather.groupBy("venue_id").agg(*[F.round(F.median(c), 4).alias(f"_m_{c}") for c in weather_columns])
    w = weather.join(med, "venue_id", "left")
    wl = w.select("venue_id", F.date_format("date", "yyyy-MM-dd").alias("key"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.coalesce(F.col(c), F.col(f"_m_{c}")).cast("string").alias("value"),
                 F.col(c).isNull().alias("was_null")) for c in weather_columns])).alias("s")).select(
        F.lit("weather").alias("kind"), "venue_id", "key", "s.*")
    mode = bookings.filter(F.col("zone").isNotNull()).groupBy("venue_id", "zone").count().groupBy("venue_id").agg(
        F.min(F.struct((-F.col("count")).alias("c"), F.col("zone").alias("z"))).getField("z").alias("_mode"))
    b = bookings.join(mode, "venue_id", "left").select(
        F.lit("zone").alias("kind"), "venue_id", F.col("booking_id").cast("string").alias("key"),
        F.lit("zone").alias("column_name"), F.coalesce("zone", "_mode").alias("value"),
        F.col("zone").isNull().alias("was_null"))
    return wl.unionByName(b)


def noshow_universe(raw: DataFrame, deduped: DataFrame, silver: DataFrame, start_date=None) -> DataFrame:
    """Rows left after each filter that builds the no-show modelling table."""
    s = silver if start_date is None else silver.filter(F.to_date("service_ts") >= F.lit(start_date))
    resolved = s.filter(F.col("status_group").isin("completada", "no_show"))
    nwi = resolved.filter(~F.col("is_walk_in"))

    def step(no, name, df, pos):
        return df.agg(F.count("*").alias("rows"), (F.count_if(F.col("status_group") == "no_show") if pos
                                                   else F.lit(None).cast("bigint")).alias("positives")).select(
            F.lit(no).alias("step_no"), F.lit(name).alias("step"), "rows", "positives")

    return _union([step(1, "raw", raw, False), step(2, "deduplicated", deduped, False),
                   step(3, "silver", s, False), step(4, "resolved", resolved, True),
                   step(5, "not_walk_in", nwi, True)])


def check_sum(df: DataFrame, a: str, b: str, total: str, tol: float = 0.01, out: str = "sum_mismatch") -> DataFrame:
    """Flag rows where round(a + b, 2) (nulls as 0) and round(total, 2) differ by more than ``tol``."""
    expected = F.round(F.coalesce(F.col(a), F.lit(0.0)) + F.coalesce(F.col(b), F.lit(0.0)), 2)
    return df.withColumn(out, F.coalesce(F.abs(expected - F.round(F.col(total), 2)) > tol, F.lit(False)))


def impute_numeric(df: DataFrame, col: str, keys=(), how: str = "median", seed: int = 7) -> DataFrame:
    """Fill nulls of ``col`` with the key group's mean or median, or with a seeded draw from its observed values.

    The draw is an inverse-CDF lookup of a hashed uniform, so it is repeatable
    and every observed value, the maximum included, can be drawn.
    """
    keys = list(keys)
    x = F.col(col)
    if how in ("mean", "median"):
        stat = (F.avg(x) if how == "mean" else F.median(x)).alias("_fill")
        g = df.groupBy(*keys).agg(stat) if keys else df.agg(stat)
        if not keys:
            value = g.first()["_fill"]
            return df.withColumn(col, F.coalesce(x, F.round(F.lit(value), 4)))
        return df.join(g, keys, "left").withColumn(col, F.coalesce(x, F.round(F.col("_fill"), 4))).drop("_fill")
    w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    obs = df.filter(x.isNotNull()).select(*keys, x.alias("_v"))
    ranked = obs.withColumn("_r", F.row_number().over(w.orderBy("_v")) - 1).withColumn("_n", F.count("*").over(w))
    u = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns], F.lit(seed)), F.lit(1000003)) / 1000003.0
    tagged = df.withColumn("_pick", F.when(x.isNull(), u))
    n = ranked.select(*keys, "_n").distinct()
    t = tagged.join(n, keys, "left") if keys else tagged.withColumn("_n", F.lit(ranked.count()))
    t = t.withColumn("_r", F.floor(F.col("_pick") * F.col("_n")).cast("bigint"))
    filled = t.join(ranked.select(*keys, "_r", "_v"), [*keys, "_r"], "left")
    return filled.withColumn(col, F.coalesce(x, F.col("_v"))).drop("_pick", "_n", "_r", "_v")


def impute_categorical(df: DataFrame, col: str, keys=()) -> DataFrame:
    """Fill nulls of ``col`` with the key group's most frequent value (ties: smallest)."""
    keys = list(keys)
    mode = df.filter(F.col(col).isNotNull()).groupBy(*keys, col).count().groupBy(*keys).agg(
        F.min(F.struct((-F.col("count")).alias("c"), F.col(col).alias("v"))).getField("v").alias("_mode"))
    if not keys:
        value = mode.first()
        return df.withColumn(col, F.coalesce(F.col(col), F.lit(value["_mode"] if value else None)))
    return df.join(mode, keys, "left").withColumn(col, F.coalesce(F.col(col), F.col("_mode"))).drop("_mode")


def dedupe_keys(df: DataFrame, keys: list[str], order: list, keep: str = "last"):
    """Keep one row per key (the last or first by ``order``), and list every row of a duplicated key."""
    o = [c.desc() if keep == "last" else c.asc() for c in [F.col(x) if isinstance(x, str) else x for x in order]]
    w = Window.partitionBy(*keys)
    tagged = df.withColumn("_rn", F.row_number().over(w.orderBy(*o))).withColumn("_n", F.count("*").over(w))
    return tagged.filter("_rn = 1").drop("_rn", "_n"), tagged.filter("_n > 1").drop("_rn", "_n")


def union_sources(frames: list[DataFrame]) -> DataFrame:
    """Bag union aligned by column name; columns missing from a source are null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
