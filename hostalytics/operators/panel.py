"""Article-by-period panels and the profiles, windows and rankings built on them.

A venue's report periods are numbered 0.. by start. The zero-filled panel
treats an absent article-period as zero sales; the sparse panel leaves it
unknown. History windows use ranges on the period index, so they measure true
periods whether or not a grid is present.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.layout import spread
from ..functions.stats import guarded_corr, safe_div

PSEUDO_DEPARTMENTS = {98: "SUGERENCIAS", 99: "APARTADO"}


def _indexed(sales: DataFrame, periods: DataFrame) -> DataFrame:
    return sales.join(periods, ["venue_id", "report_start", "report_end"])


def _grid(sales: DataFrame, periods: DataFrame, cells: DataFrame) -> DataFrame:
    """Every article in every period of its venue, with its cells where there are any."""
    arts = sales.filter(F.col("article_code").isNotNull()).select("venue_id", "article_code").distinct()
    keys = ["venue_id", "article_code", "period_index"]
    return spread(spread(arts.join(periods, "venue_id"), keys).join(cells, keys, "left"), keys[:2])


def panel_zero_filled(sales: DataFrame, periods: DataFrame) -> DataFrame:
    """Full article-by-period grid per venue; absent cells have zero units and amount."""
    cells = _indexed(sales.filter(F.col("article_code").isNotNull()), periods).groupBy(
        "venue_id", "article_code", "period_index").agg(F.sum("units").alias("_u"), F.sum("amount").alias("_a"))
    g = _grid(sales, periods, cells)
    u = F.coalesce("_u", F.lit(0.0))
    a = F.coalesce("_a", F.lit(0.0))
    return g.select("venue_id", "article_code", "period_index", "report_start", "report_end",
                    u.alias("units"), a.alias("amount"), F.when(u != 0, a / u).alias("unit_price"))


def panel_sparse(sales: DataFrame, periods: DataFrame) -> DataFrame:
    """Full grid where absent cells stay unknown, with observed flag, latest metadata and density."""
    s = _indexed(sales.filter(F.col("article_code").isNotNull()), periods)
    cells = s.groupBy("venue_id", "article_code", "period_index").agg(F.sum("units").alias("units"), F.count("*").alias("_rows"))
    meta = s.groupBy("venue_id", "article_code").agg(
        F.max(F.struct("period_index", "article_name", "department_code")).alias("_m"),
        F.count_distinct("period_index").alias("_obs"))
    n_p = periods.groupBy("venue_id").agg(F.count("*").alias("_np"))
    g = _grid(sales, periods, cells).join(meta, ["venue_id", "article_code"]).join(n_p, "venue_id")
    return g.select("venue_id", "article_code", "period_index", "units",
                    F.col("_rows").isNotNull().alias("target_observed"),
                    F.col("_m.article_name").alias("article_name"), F.col("_m.department_code").alias("department_code"),
                    (F.col("_obs") / F.col("_np")).alias("density"), "report_start", "report_end")


def resolve_department(sales: DataFrame) -> DataFrame:
    """Replace pseudo-departments by the article's real department from nearby reports.

    APARTADO takes the next later real department, else the previous;
    SUGERENCIAS the previous, else the next. Rows of the same date do not see
    each other.
    """
    real = F.when(F.col("department_code").isNotNull() & ~F.col("department_code").isin(list(PSEUDO_DEPARTMENTS)),
                  F.struct("department_code", "department_name"))
    day = F.datediff("report_start", F.lit("1970-01-01"))
    s = sales.withColumn("_d", day).withColumn("_real", real)
    w = Window.partitionBy("venue_id", "article_code").orderBy("_d")
    prev = F.last("_real", ignorenulls=True).over(w.rangeBetween(Window.unboundedPreceding, -1))
    nxt = F.first("_real", ignorenulls=True).over(w.rangeBetween(1, Window.unboundedFollowing))
    s = s.withColumn("_prev", prev).withColumn("_next", nxt)
    code = F.col("department_code")
    pick = (F.when(code == 99, F.coalesce("_next", "_prev")).when(code == 98, F.coalesce("_prev", "_next")))
    s = s.withColumn("_pick", pick)
    return s.select("venue_id", "report_start", "report_end", "source_file", "article_code", "article_name", "units",
                    "amount", "complimentary",
                    F.coalesce(F.col("_pick.department_code"), code).alias("department_code"),
                    F.when(F.col("_pick").isNotNull(), F.col("_pick.department_name")).otherwise(
                        F.col("department_name")).alias("department_name"),
                    F.coalesce(code == 98, F.lit(False)).alias("was_suggestion"))


def department_mix(resolved: DataFrame, top: int = 6) -> DataFrame:
    """Department totals and shares per venue, and the top departments' units by period."""
    tot = resolved.groupBy("venue_id", "department_code").agg(F.sum("units").alias("units"),
                                                              F.sum("amount").alias("amount"))
    tot = tot.withColumn("share", safe_div(F.col("amount"), F.sum("amount").over(Window.partitionBy("venue_id"))))
    w = Window.partitionBy("venue_id").orderBy(F.col("amount").desc(), F.col("department_code"))
    top_d = tot.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= top).select("venue_id", "department_code")
    per = resolved.groupBy("venue_id", "report_start", "department_code").agg(
        F.sum("units").alias("units"), F.sum("amount").alias("amount"))
    per = per.withColumn("share", safe_div(F.col("amount"),
                                           F.sum("amount").over(Window.partitionBy("venue_id", "report_start"))))
    per = per.join(top_d, ["venue_id", "department_code"], "left_semi")
    t = tot.select(F.lit("total").alias("kind"), "venue_id", "department_code",
                   F.lit(None).cast("date").alias("report_start"), "units", "amount", "share")
    p = per.select(F.lit("period").alias("kind"), "venue_id", "department_code", "report_start", "units", "amount", "share")
    return t.unionByName(p)


def period_audit(raw_sales: DataFrame) -> DataFrame:
    """Audit of each venue's report periods over all raw sales rows."""
    days = (F.datediff("report_end", "report_start") + 1).cast("int")
    g = raw_sales.groupBy("venue_id", "report_start", "report_end").agg(
        F.count("*").alias("n_rows"), F.count_distinct("article_code").alias("n_articles"),
        F.sum("units").alias("units"), F.sum("amount").alias("amount"),
        F.count_if(F.col("amount") < 0).alias("negative_amount_rows"),
        F.count_if(F.col("article_name").isNull()).alias("missing_name_rows"))
    return g.select("venue_id", "report_start", "report_end", days.alias("days"), "n_rows", "n_articles", "units",
                    "amount", "negative_amount_rows", "missing_name_rows", (days != 7).alias("non_weekly"))


def article_profile(sales: DataFrame, periods: DataFrame, core_periods: int = 8, core_units: float = 20) -> DataFrame:
    """Per venue and article: observed and positive periods, totals, coverage, recency and a core flag."""
    s = _indexed(sales.filter(F.col("article_code").isNotNull()), periods)
    cells = s.groupBy("venue_id", "article_code", "period_index").agg(F.sum("units").alias("u"),
                                                                        F.sum("amount").alias("a"))
    last = periods.groupBy("venue_id").agg(F.max("period_index").alias("_last"), F.count("*").alias("_np"))
    g = cells.groupBy("venue_id", "article_code").agg(
        F.count("*").alias("observed_periods"), F.count_if(F.col("u") > 0).alias("positive_periods"),
        F.sum("u").alias("units"), F.sum("a").alias("amount"), F.max("period_index").alias("_seen"))
    g = g.join(last, "venue_id")
    return g.select("venue_id", "article_code", "observed_periods", "positive_periods", "units", "amount",
                    (F.col("observed_periods") / F.col("_np")).alias("coverage"),
                    (F.col("_last") - F.col("_seen")).cast("int").alias("periods_since_last"),
                    ((F.col("positive_periods") >= core_periods) & (F.col("units") >= core_units)).alias("core"))


CATCH_ALL_WORDS = ["varios", "otros", "suplemento"]


def price_stability(sales: DataFrame, min_rows: int = 10) -> DataFrame:
    """Unit price variability per article across venues, catch-all names and department count."""
    s = sales.filter((F.col("units") > 0) & ~F.col("complimentary")).withColumn("_p", F.col("amount") / F.col("units"))
    catch = F.lower(F.col("article_name")).rlike("|".join(CATCH_ALL_WORDS))
    depts = sales.filter(F.col("department_code").isNotNull() & ~F.col("department_code").isin(list(PSEUDO_DEPARTMENTS)))
    nd = depts.groupBy("article_code").agg(F.count_distinct("department_code").alias("n_departments"))
    names = sales.groupBy("article_code").agg(F.max(F.coalesce(catch, F.lit(False)).cast("int")).alias("_c"))
    g = s.groupBy("article_code").agg(
        F.count("*").alias("n_rows"), F.avg("_p").alias("mean_price"), F.stddev_samp("_p").alias("std_price"),
        (F.max("_p") - F.min("_p")).alias("price_range"))
    g = g.join(names, "article_code", "left").join(nd, "article_code", "left")
    return g.select("article_code", "n_rows", "mean_price", "std_price", "price_range",
                    F.when(F.col("mean_price") != 0, F.col("std_price") / F.col("mean_price")).alias("cv"),
                    (F.col("n_rows") >= min_rows).alias("trusted"), (F.coalesce("_c", F.lit(0)) == 1).alias("catch_all"),
                    F.coalesce("n_departments", F.lit(0)).cast("bigint").alias("n_departments"))


def select_articles(sales: DataFrame, periods: DataFrame, threshold: float = 90.0, excluded=()) -> DataFrame:
    """Articles sold in at least ``threshold`` percent of the venue's periods, with the shares they cover."""
    s = _indexed(sales.filter(F.col("article_code").isNotNull()), periods)
    if excluded:
        s = s.filter(~F.col("article_code").isin(list(excluded)))
    cells = s.groupBy("venue_id", "article_code", "period_index").agg(F.sum("units").alias("u"),
                                                                        F.sum("amount").alias("a"))
    np_ = periods.groupBy("venue_id").agg(F.count("*").alias("_np"))
    g = cells.groupBy("venue_id", "article_code").agg(F.count_if(F.col("u") > 0).alias("_act"),
                                                      F.sum("a").alias("_a"), F.sum("u").alias("_u"))
    w = Window.partitionBy("venue_id")
    g = g.join(np_, "venue_id").select("*", F.sum("_a").over(w).alias("_ta"), F.sum("_u").over(w).alias("_tu"))
    g = g.withColumn("activity_pct", 100.0 * F.col("_act") / F.col("_np"))
    return g.filter(F.col("activity_pct") >= threshold).select(
        "venue_id", "article_code", "activity_pct", safe_div(F.col("_a"), F.col("_ta")).alias("amount_share"),
        safe_div(F.col("_u"), F.col("_tu")).alias("units_share"))


def article_threshold_sweep(sales: DataFrame, periods: DataFrame, thresholds=(50, 60, 70, 80, 90, 95)) -> DataFrame:
    """How many articles each venue keeps at several activity thresholds, and the part of its sales that they cover."""
    rows = select_articles(sales, periods, 0.0).withColumn("threshold", F.explode(F.array(*map(F.lit, thresholds))))
    kept = F.col("activity_pct") >= F.col("threshold")
    share = lambda c: F.when(F.count(c) > 0, F.coalesce(F.sum(F.when(kept, F.col(c))), F.lit(0.0))).alias(c)
    return rows.groupBy("venue_id", "threshold").agg(F.count_if(kept).alias("n_articles"), share("amount_share"), share("units_share"))


def period_covers(periods: DataFrame, bookings: DataFrame) -> DataFrame:
    """Covers of completed bookings whose reservation date falls in each period."""
    days = periods.select("venue_id", "period_index", F.explode(F.sequence("report_start", "report_end")).alias("date"))
    b = bookings.filter(F.col("status_group") == "completada").groupBy(
        "venue_id", F.col("reservation_date").alias("date")).agg(F.sum("people").alias("_c"))
    return days.join(b, ["venue_id", "date"], "left").groupBy("venue_id", "period_index").agg(
        F.coalesce(F.sum("_c"), F.lit(0)).cast("double").alias("covers"))


def occupancy_proxy(panel: DataFrame, covers: DataFrame, min_points: int = 5) -> DataFrame:
    """Correlation of each article's period units with the venue's period covers."""
    j = panel.join(covers, ["venue_id", "period_index"], "left").withColumn("covers", F.coalesce("covers", F.lit(0.0)))
    g = j.groupBy("venue_id", "article_code").agg(F.count("*").alias("n_points"),
                                                  guarded_corr(F.col("units"), F.col("covers")).alias("_c"))
    return g.select("venue_id", "article_code", "n_points",
                    F.when(F.col("n_points") >= min_points, F.col("_c")).alias("corr"))


def within_correlation(panel: DataFrame, covers: DataFrame) -> DataFrame:
    """Global and within-article correlation of units with covers per venue."""
    j = panel.join(covers, ["venue_id", "period_index"], "left").withColumn("covers", F.coalesce("covers", F.lit(0.0)))
    w = Window.partitionBy("venue_id", "article_code")
    j = j.select("venue_id", "units", "covers",
                 (F.col("units") - F.avg("units").over(w)).alias("_du"),
                 (F.col("covers") - F.avg("covers").over(w)).alias("_dc"),
                 (F.log1p("units") - F.avg(F.log1p("units")).over(w)).alias("_dl"))
    return j.groupBy("venue_id").agg(
        F.count("*").alias("n"), guarded_corr(F.col("units"), F.col("covers")).alias("global_corr"),
        guarded_corr(F.col("_du"), F.col("_dc")).alias("within_corr"),
        guarded_corr(F.col("_dl"), F.col("_dc")).alias("within_log_corr"))


def target_profile(panel: DataFrame) -> DataFrame:
    """Zero share, mean, sample std, range and coefficient of variation of units per article."""
    g = panel.groupBy("venue_id", "article_code").agg(
        F.avg((F.col("units") == 0).cast("double")).alias("zero_share"), F.avg("units").alias("mean"),
        F.stddev_samp("units").alias("std"), F.min("units").alias("min"), F.max("units").alias("max"))
    return g.withColumn("cv", F.when(F.col("mean") != 0, F.col("std") / F.col("mean")))


def centered_average(daily: DataFrame, panel: DataFrame) -> DataFrame:
    """Centered moving averages: seven open days of revenue, four periods of article units."""
    wd = Window.partitionBy("venue_id").orderBy("ticket_date")
    d7 = wd.rowsBetween(-3, 3)
    rev = F.col("revenue").cast("double")
    daily_rows = daily.select(
        F.lit("daily").alias("kind"), "venue_id", F.lit(None).cast("bigint").alias("entity"),
        (F.row_number().over(wd) - 1).cast("int").alias("position"),
        F.when(F.count(rev).over(d7) == 7, F.avg(rev).over(d7)).alias("value"))
    wp = Window.partitionBy("venue_id", "article_code").orderBy("period_index")
    p4 = wp.rowsBetween(-2, 1)
    weekly = panel.select(
        F.lit("weekly").alias("kind"), "venue_id", F.col("article_code").alias("entity"),
        F.col("period_index").cast("int").alias("position"),
        F.when(F.count("units").over(p4) == 4, F.avg("units").over(p4)).alias("value"))
    return daily_rows.unionByName(weekly)


def with_ewma(df: DataFrame, col: str, order: str, keys: list[str], name: str = "ewma", block: int = 512) -> DataFrame:
    """Add the adjusted EWMA (weight 0.5 per step back) of earlier rows; null values are skipped but age.

    Weights double from row to row, so one running sum serves all rows. It starts anew with
    every ``block`` rows and takes in the two blocks before, to stay within double precision;
    older rows weigh less than 2 ** -1024.
    """
    series = Window.partitionBy(*keys)
    i = F.row_number().over(series.orderBy(order)) - 1
    rows = df.withColumn("_i", i).withColumn("_block", F.floor(F.col("_i") / block))
    weight = F.pow(F.lit(2.0), F.col("_i") % block)
    rows = rows.withColumn("_x", F.coalesce(F.col(col) * weight, F.lit(0.0))).withColumn("_w", F.when(F.col(col).isNotNull(), weight).otherwise(0.0))
    own = Window.partitionBy(*keys, "_block").orderBy("_i").rowsBetween(Window.unboundedPreceding, -1)

    def total(c: str) -> F.Column:
        older = [F.coalesce(F.sum(c).over(series.orderBy("_block").rangeBetween(-k, -k)), F.lit(0.0)) for k in (1, 2)]
        shrink = 0.5 ** block
        return F.coalesce(F.sum(c).over(own), F.lit(0.0)) + (older[0] + older[1] * shrink) * shrink

    rows = rows.select("*", total("_x").alias("_num"), total("_w").alias("_den"))
    return rows.withColumn(name, F.when(F.col("_den") > 0, F.col("_num") / F.col("_den"))).drop("_i", "_block", "_x", "_w", "_num", "_den")


def lagged_ewma(panel: DataFrame) -> DataFrame:
    """Lag one and the lagged EWMA of earlier periods of each article's units."""
    keys = ["venue_id", "article_code"]
    w = Window.partitionBy(*keys).orderBy("period_index")
    rows = panel.select(*keys, "period_index", "units", F.lag("units", 1).over(w).alias("lag_1"))
    return with_ewma(rows, "units", "period_index", keys)


def panel_history(sparse: DataFrame) -> DataFrame:
    """History features of observed cells measured in true periods."""
    obs = sparse.filter("target_observed").select("venue_id", "article_code", "period_index", "units")
    w = Window.partitionBy("venue_id", "article_code").orderBy("period_index")

    def at(k):
        return F.max("units").over(w.rangeBetween(-k, -k))

    r4, r8 = w.rangeBetween(-4, -1), w.rangeBetween(-8, -1)
    allp = w.rangeBetween(Window.unboundedPreceding, -1)
    return obs.select(
        "venue_id", "article_code", "period_index", "units",
        at(1).alias("lag_1"), at(2).alias("lag_2"), at(4).alias("lag_4"), at(8).alias("lag_8"),
        F.avg("units").over(r4).alias("mean_4"), F.count("units").over(r4).alias("count_4"),
        F.avg("units").over(r8).alias("mean_8"), F.count("units").over(r8).alias("count_8"),
        F.avg("units").over(allp).alias("expanding_mean"), F.count("units").over(allp).alias("prior_obs"))


def fill_forward_backward(panel: DataFrame) -> DataFrame:
    """Unknown unit prices filled forward, then backward, within each article."""
    w = Window.partitionBy("venue_id", "article_code").orderBy("period_index")
    fwd = F.last("unit_price", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    bwd = F.first("unit_price", ignorenulls=True).over(w.rowsBetween(0, Window.unboundedFollowing))
    return panel.select("venue_id", "article_code", "period_index", "unit_price", F.coalesce(fwd, bwd).alias("price_filled"))


def pareto(sales: DataFrame, share: float = 0.8) -> DataFrame:
    """Pareto ranking of articles and departments by amount, and how many reach the given share."""
    s = sales.filter(~F.col("complimentary"))
    lv = s.select("venue_id", "amount", F.explode(F.array(
        F.struct(F.lit("article").alias("level"), F.col("article_code").alias("code")),
        F.struct(F.lit("department").alias("level"), F.col("department_code").alias("code")))).alias("k"))
    g = lv.groupBy("venue_id", F.col("k.level").alias("level"), F.col("k.code").alias("code")).agg(
        F.sum("amount").alias("amount"))
    part = Window.partitionBy("venue_id", "level")
    w = part.orderBy(F.col("amount").desc(), F.col("code").asc_nulls_last())
    g = g.select("*", F.row_number().over(w).cast("int").alias("rank"),
                 safe_div(F.col("amount"), F.sum("amount").over(part)).alias("share"))
    g = g.withColumn("cum_share", F.sum("share").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return g.withColumn("items_to_80", (F.count_if(F.col("cum_share") <= share).over(part) + 1).cast("bigint")).select(
        "venue_id", "level", "code", "amount", "rank", "share", "cum_share", "items_to_80")


def top_categories(raw_sales: DataFrame, top: int = 10) -> DataFrame:
    """Top trimmed article names by count, sum, mean and median of amount."""
    c = raw_sales.select(F.trim("article_name").alias("category"), "amount").filter(
        F.col("category").isNotNull() & (F.col("category") != ""))
    g = c.groupBy("category").agg(F.count("*").cast("double").alias("count"), F.sum("amount").alias("sum"),
                                  F.avg("amount").alias("mean"), F.median("amount").alias("median"))
    long = g.select("category", F.explode(F.array(*[F.struct(F.lit(s).alias("stat"), F.col(s).alias("value"))
                                                   for s in ["count", "sum", "mean", "median"]])).alias("k"))
    long = long.select(F.col("k.stat").alias("stat"), "category", F.col("k.value").alias("value"))
    w = Window.partitionBy("stat").orderBy(F.col("value").desc_nulls_last(), F.col("category"))
    return long.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= top).select(
        "stat", "rank", "category", "value")


def expanding_folds(periods: DataFrame, holdout: int = 6, n_folds: int = 4, size: int = 4) -> DataFrame:
    """Expanding-window validation folds over each venue's periods, holdout periods excluded."""
    n = F.count("*").over(Window.partitionBy("venue_id"))
    p = periods.select("venue_id", "period_index", (n - holdout).alias("_q"))
    p = p.filter(F.col("_q") >= n_folds * size + 1)
    f = p.select("*", F.explode(F.sequence(F.lit(1), F.lit(n_folds))).alias("fold"))
    start = F.col("_q") - n_folds * size + size * (F.col("fold") - 1)
    role = F.when(F.col("period_index") < start, "train").when(F.col("period_index") <= start + size - 1, "valid")
    return f.select("venue_id", F.col("fold").cast("int").alias("fold"), "period_index", role.alias("role")).filter(
        F.col("role").isNotNull())


def next_period_forecast(sparse: DataFrame, recent: int = 4) -> DataFrame:
    """Rank articles for each venue's next period by the mean of their observed periods."""
    obs = sparse.filter("target_observed")
    last = sparse.groupBy("venue_id").agg(F.max("period_index").alias("_last"))
    g = obs.join(last, "venue_id").groupBy("venue_id", "article_code").agg(
        F.avg("units").alias("_m"), F.max("period_index").alias("_seen"), F.first("_last").alias("_last"))
    g = g.filter(F.col("_seen") > F.col("_last") - recent)
    fc = F.greatest(F.col("_m"), F.lit(0.0))
    w = Window.partitionBy("venue_id").orderBy(F.col("forecast").desc(), F.col("article_code"))
    g = g.select("venue_id", "article_code", fc.alias("forecast"), F.bround(fc, 0).cast("bigint").alias("forecast_rounded"))
    return g.withColumn("rank", F.row_number().over(w).cast("int"))


def normalize_periods(sales: DataFrame, weekly_only: bool = True, drop_complimentary: bool = False) -> DataFrame:
    """Sales lines of complete weekly periods with units per day and unit price.

    Drops reports whose inclusive length is not seven days when ``weekly_only``
    and complimentary lines when ``drop_complimentary``.
    """
    s = sales
    if weekly_only:
        s = s.filter(F.col("period_days") == 7)
    if drop_complimentary:
        s = s.filter(~F.col("complimentary"))
    return s
