"""Gold layer: daily and period tables per venue, and the aggregates built on them.

Every table aggregates before it joins, so joins see one row per (venue, day)
or per (venue, period) instead of fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.layout import spread
from ..functions.stats import money, money_sum, safe_div, weekday0
from .calendar import daily_events, period_days
from .silver import holiday_names


def daily_revenue(tickets: DataFrame) -> DataFrame:
    """Revenue and ticket statistics per (venue_id, ticket_date) from deduplicated tickets."""
    # Whole days come together first: an exact median keeps a table of values for each day in every task that sees the day.
    tickets = spread(tickets.select("venue_id", "ticket_date", "document_id", "document_total"), ["venue_id", "ticket_date"])
    copies = Window.partitionBy("venue_id", "document_id", "ticket_date").orderBy("document_id")
    tickets = tickets.withColumn("_copy", F.row_number().over(copies))
    out = tickets.groupBy("venue_id", "ticket_date").agg(
        money_sum(F.col("document_total")).alias("revenue"),
        F.count_if(F.col("document_id").isNotNull() & (F.col("_copy") == 1)).alias("n_tickets"),
        F.median("document_total").alias("median_ticket"),
        F.stddev_samp("document_total").alias("std_ticket"),
        F.max("document_total").alias("max_ticket"))
    return out.select("venue_id", "ticket_date", "revenue", "n_tickets",
                      safe_div(F.col("revenue"), F.col("n_tickets")).alias("avg_ticket"),
                      "median_ticket", "std_ticket", "max_ticket")


def booking_day_counts(bookings: DataFrame) -> DataFrame:
    """Booking outcomes per (venue_id, reservation_date) from silver bookings."""
    g = F.col("status_group")
    return bookings.groupBy("venue_id", F.col("reservation_date").alias("date")).agg(
        F.count_if(g == "completada").alias("n_completed"),
        F.count_if(g == "cancelada").alias("n_cancelled"),
        F.count_if(g == "no_show").alias("n_no_show"),
        F.count_if(g == "liberada").alias("n_released"),
        F.coalesce(F.sum(F.when(g == "completada", F.col("people"))), F.lit(0)).cast("bigint").alias("covers_completed"))


def _rate(count: str) -> F.Column:
    return F.coalesce(F.round(safe_div(100 * F.col(count), F.col("resolved")), 2), F.lit(0.0))


def daily_master(tickets: DataFrame, bookings: DataFrame, weather: DataFrame, holidays: DataFrame,
                 events: DataFrame, weekend_days=(4, 5)) -> DataFrame:
    """One row per venue and open day joining ticket measures, booking outcomes, weather and calendar.

    ``tickets`` are deduplicated tickets, ``bookings`` silver bookings,
    ``weather`` daily weather. Weekend days are weekday numbers (Monday 0).
    """
    day = tickets.groupBy("venue_id", F.col("ticket_date").alias("date")).agg(
        F.sum(money(F.col("document_total"))).cast("double").alias("revenue"),
        F.count("*").alias("n_tickets"),
        F.avg("document_total").alias("avg_ticket"),
        F.median("document_total").alias("median_ticket"))
    counts = booking_day_counts(bookings)
    names = F.broadcast(holiday_names(holidays).withColumnRenamed("holiday_date", "date"))
    ev = daily_events(events).select("venue_id", "date", F.col("event_name").alias("_ev"),
                                     F.col("intensity").alias("_int"))
    w = weather.select("venue_id", "date", "temperature_mean", "precipitation_mm", "sunshine_h")
    j = (day.join(counts, ["venue_id", "date"], "left").join(w, ["venue_id", "date"], "left")
         .join(names, "date", "left").join(ev, ["venue_id", "date"], "left"))
    cnt = ["n_completed", "n_cancelled", "n_no_show", "n_released", "covers_completed"]
    j = j.select("*", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(f"_{c}") for c in cnt]).drop(*cnt)
    for c in cnt:
        j = j.withColumnRenamed(f"_{c}", c)
    j = j.withColumn("resolved", F.col("n_completed") + F.col("n_cancelled") + F.col("n_no_show"))
    wd = weekday0(F.col("date"))
    return j.select(
        "venue_id", "date", "revenue", "n_tickets", "avg_ticket", "median_ticket",
        *cnt[:4], "covers_completed", "resolved",
        _rate("n_no_show").alias("no_show_rate"), _rate("n_cancelled").alias("cancel_rate"),
        _rate("n_released").alias("released_rate"),
        "temperature_mean", "precipitation_mm", "sunshine_h",
        F.coalesce("holiday_name", F.lit("sin_festivo")).alias("holiday_name"),
        F.coalesce("_ev", F.lit("sin_evento")).alias("event_name"),
        F.coalesce("_int", F.lit(0)).cast("bigint").alias("event_intensity"),
        wd.isin(list(weekend_days)).alias("is_weekend"), (wd == 0).alias("is_monday"))


def assert_unique(df: DataFrame, keys: list[str]) -> DataFrame:
    """Raise if any key appears twice; returns ``df`` unchanged otherwise."""
    dup = df.groupBy(*keys).count().filter("count > 1").limit(1).collect()
    if dup:
        raise ValueError(f"duplicate key {dup[0].asDict()} for {keys}")
    return df


def period_exogenous(periods: DataFrame, master: DataFrame) -> DataFrame:
    """Roll the daily gold table up to each venue's report periods."""
    p = periods.select("venue_id", "report_start", "report_end").distinct()
    days = period_days(p)
    month_days = days.groupBy("venue_id", "report_start", "report_end", F.month("date").alias("m")).count()
    modal = month_days.groupBy("venue_id", "report_start", "report_end").agg(
        F.min(F.struct((-F.col("count")).alias("c"), F.col("m"))).getField("m").cast("int").alias("modal_month"))
    m = master.select("venue_id", "date", "revenue", "n_tickets", "covers_completed", "no_show_rate",
                      "cancel_rate", "temperature_mean", "precipitation_mm", "holiday_name", "event_name")
    j = days.join(m, ["venue_id", "date"])
    agg = j.groupBy("venue_id", "report_start", "report_end").agg(
        F.count("*").alias("days_covered"), F.sum("revenue").alias("revenue"),
        F.sum("n_tickets").alias("n_tickets"), F.sum("covers_completed").alias("covers_completed"),
        F.avg("no_show_rate").alias("no_show_rate"), F.avg("cancel_rate").alias("cancel_rate"),
        F.avg("temperature_mean").alias("temperature_mean"), F.sum("precipitation_mm").alias("precipitation_mm"),
        F.count_if(F.col("holiday_name") != "sin_festivo").alias("holiday_days"),
        F.count_if(F.col("event_name") != "sin_evento").alias("event_days"))
    keys = ["venue_id", "report_start", "report_end"]
    out = p.join(agg, keys, "left").join(modal, keys, "left")
    zero = ["days_covered", "n_tickets", "covers_completed", "holiday_days", "event_days"]
    return out.select(
        *keys, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in zero[:1]],
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in zero[1:3]],
        "no_show_rate", "cancel_rate", "temperature_mean", "precipitation_mm",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in zero[3:]], "modal_month")


def seasonal_profile(daily: DataFrame) -> DataFrame:
    """Mean, median, sample std and count of daily revenue by weekday and by month."""
    rev = F.col("revenue").cast("double")
    d = daily.select("venue_id", rev.alias("rev"), F.explode(F.array(
        F.struct(F.lit("weekday").alias("by"), weekday0(F.col("ticket_date")).alias("bucket")),
        F.struct(F.lit("month").alias("by"), F.month("ticket_date").alias("bucket")))).alias("k"))
    return d.groupBy("venue_id", F.col("k.by").alias("by"), F.col("k.bucket").cast("int").alias("bucket")).agg(
        F.avg("rev").alias("mean"), F.median("rev").alias("median"), F.stddev_samp("rev").alias("std"),
        F.count("*").alias("n_days"))


def booking_mix(bookings: DataFrame) -> DataFrame:
    """Counts, covers and shares of status groups overall, by shift and by origin."""
    d = bookings.select("venue_id", "status_group", "people", F.explode(F.array(
        F.struct(F.lit("all").alias("dimension"), F.lit("all").alias("level")),
        F.struct(F.lit("shift").alias("dimension"), F.col("shift").alias("level")),
        F.struct(F.lit("origin").alias("dimension"), F.col("origin").alias("level")))).alias("k"))
    g = d.groupBy("venue_id", F.col("k.dimension").alias("dimension"), F.col("k.level").alias("level"),
                  "status_group").agg(F.count("*").alias("n"), F.sum("people").alias("covers"))
    w = Window.partitionBy("venue_id", "dimension", "level")
    return g.select("venue_id", "dimension", "level", "status_group", "n", "covers",
                    (F.col("n") / F.sum("n").over(w)).alias("share"),
                    safe_div(F.col("covers"), F.col("n")).alias("mean_party"))


RESOLVED = ["completada", "cancelada", "no_show"]


def monthly_loss_rates(bookings: DataFrame) -> DataFrame:
    """Cancellation and no-show percentages per venue and month over resolved bookings."""
    r = bookings.filter(F.col("status_group").isin(RESOLVED))
    g = r.groupBy("venue_id", F.trunc("reservation_date", "month").alias("month")).agg(
        F.count("*").alias("n_resolved"),
        F.count_if(F.col("status_group") == "cancelada").alias("_c"),
        F.count_if(F.col("status_group") == "no_show").alias("_n"))
    cancel = 100.0 * F.col("_c") / F.col("n_resolved")
    noshow = 100.0 * F.col("_n") / F.col("n_resolved")
    return g.select("venue_id", "month", "n_resolved", cancel.alias("cancel_pct"), noshow.alias("no_show_pct"),
                    (cancel + noshow).alias("loss_pct"))


def lead_time_stats(bookings: DataFrame) -> DataFrame:
    """Lead time in days per venue and status group, kept within [0, 365] days."""
    d = bookings.withColumn("lead_days", F.col("lead_hours") / 24).filter(
        (F.col("lead_days") >= 0) & (F.col("lead_days") <= 365))
    return d.groupBy("venue_id", "status_group").agg(
        F.count("*").alias("n"), F.avg("lead_days").alias("mean_days"), F.median("lead_days").alias("median_days"),
        F.percentile("lead_days", 0.95).alias("p95_days"),
        F.avg((F.col("lead_hours") < 1).cast("double")).alias("share_under_1h"),
        F.avg((F.col("lead_days") >= 1).cast("double")).alias("share_ge_1d"))


def advance_bookings(bookings: DataFrame, horizon: int = 1) -> DataFrame:
    """Bookings already made ``horizon`` days before each service day, in any status."""
    counted = F.col("created_date") <= F.date_sub("reservation_date", horizon)
    lead = F.datediff("reservation_date", "created_date")
    return bookings.groupBy("venue_id", "reservation_date").agg(
        F.count_if(counted).alias("n_advance"),
        F.coalesce(F.sum(F.when(counted, F.col("people"))), F.lit(0)).cast("bigint").alias("covers_advance"),
        F.count_if(counted & (F.col("people") > 20)).alias("large_groups"),
        F.avg(F.when(counted, lead)).alias("mean_lead_days"))


def tip_ratio(tips: DataFrame) -> DataFrame:
    """Tip as a percentage of the amount per venue, anomalies excluded."""
    k = tips.filter(F.col("tip").isNotNull() & (F.col("document_amount") > 0) & ~F.col("tip_above_amount"))
    k = k.withColumn("ratio_pct", 100.0 * F.col("tip") / F.col("document_amount"))
    return k.groupBy("venue_id").agg(
        F.count("*").alias("n"), F.avg("ratio_pct").alias("mean_ratio_pct"),
        F.median("ratio_pct").alias("median_ratio_pct"), F.percentile("tip", 0.99).alias("p99_tip"),
        F.percentile("ratio_pct", 0.99).alias("p99_ratio_pct"))


def dated_tips(tips: DataFrame, tickets: DataFrame) -> DataFrame:
    """Silver tips dated by the ticket of the same document; tips without a ticket drop out."""
    return tips.join(tickets.select("venue_id", "document_id", "ticket_date"), ["venue_id", "document_id"])


def tips_by_weekday(tips: DataFrame, tickets: DataFrame) -> DataFrame:
    """Tip count, mean tip and mean tip ratio by weekday of the ticket."""
    d = dated_tips(tips, tickets).withColumn("weekday", weekday0(F.col("ticket_date")))
    return d.groupBy("weekday").agg(
        F.count("tip").alias("n_tips"), F.avg("tip").alias("mean_tip"),
        F.avg(F.when(F.col("document_amount") > 0, F.col("tip") / F.col("document_amount"))).alias("mean_ratio"))


def _response_stats(y: str = "revenue") -> list:
    return [F.count("*").alias("n"), F.avg(y).alias("mean"), F.median(y).alias("median"),
            F.stddev_samp(y).alias("std"), (F.stddev_samp(y) / F.sqrt(F.count("*"))).alias("se")]


def binned_response(master: DataFrame) -> DataFrame:
    """Daily revenue by right-closed rain bins and by temperature quartile bins."""
    p = F.col("precipitation_mm")
    rain = master.filter(p.isNotNull()).withColumn(
        "bin", F.when(p <= 0, "0").when(p <= 1, "(0,1]").when(p <= 5, "(1,5]").otherwise(">5"))
    rain_stats = rain.groupBy(F.lit("rain").alias("variable"), "bin").agg(*_response_stats())
    t = master.filter(F.col("temperature_mean").isNotNull())
    q = t.agg(F.percentile("temperature_mean", [0.25, 0.5, 0.75]).alias("q")).first()["q"]
    x = F.col("temperature_mean")
    if q is None:
        return rain_stats
    temp = t.withColumn("bin", F.when(x <= q[0], "q1").when(x <= q[1], "q2").when(x <= q[2], "q3").otherwise("q4"))
    temp_stats = temp.groupBy(F.lit("temperature").alias("variable"), "bin").agg(*_response_stats())
    return rain_stats.unionByName(temp_stats)


def _closing_sunday(d):
    return F.date_add(d, 6 - weekday0(d))


def resample_series(tickets: DataFrame, bookings: DataFrame) -> DataFrame:
    """Weekly (closing Sunday) and monthly revenue, tickets and bookings per venue, empty buckets kept."""
    span = tickets.groupBy("venue_id").agg(F.min("ticket_date").alias("lo"), F.max("ticket_date").alias("hi"))
    weeks = span.select("venue_id", F.lit("W").alias("freq"), F.explode(F.sequence(
        _closing_sunday(F.col("lo")), _closing_sunday(F.col("hi")), F.expr("INTERVAL 7 DAYS"))).alias("bucket"))
    months = span.select("venue_id", F.lit("M").alias("freq"), F.explode(F.sequence(
        F.trunc("lo", "month"), F.trunc("hi", "month"), F.expr("INTERVAL 1 MONTH"))).alias("bucket"))
    spine = weeks.unionByName(months)

    def buckets(df, dcol):
        return df.select("*", F.explode(F.array(
            F.struct(F.lit("W").alias("freq"), _closing_sunday(F.col(dcol)).alias("bucket")),
            F.struct(F.lit("M").alias("freq"), F.trunc(dcol, "month").alias("bucket")))).alias("k")) \
            .select("*", F.col("k.freq").alias("freq"), F.col("k.bucket").alias("bucket"))

    t = buckets(tickets, "ticket_date").groupBy("venue_id", "freq", "bucket").agg(
        F.sum(money(F.col("document_total"))).cast("double").alias("revenue"), F.count("*").alias("n_tickets"),
        F.median("document_total").alias("median_ticket"))
    b = buckets(bookings, "reservation_date").groupBy("venue_id", "freq", "bucket").agg(
        F.count("*").alias("n_bookings"))
    keys = ["venue_id", "freq", "bucket"]
    out = spine.join(t, keys, "left").join(b, keys, "left")
    return out.select(*keys, F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
                      F.coalesce("n_tickets", F.lit(0)).cast("bigint").alias("n_tickets"), "median_ticket",
                      F.coalesce("n_bookings", F.lit(0)).cast("bigint").alias("n_bookings"))


def distribution_summary(tickets: DataFrame, bins: int = 30) -> DataFrame:
    """Equal-width histogram and box statistics of ticket totals per venue."""
    x = F.col("document_total")
    st = tickets.groupBy("venue_id").agg(
        F.min(x).alias("lo"), F.max(x).alias("hi"), F.count(x).alias("n"),
        F.percentile(x, [0.25, 0.5, 0.75]).alias("q"))
    j = tickets.select("venue_id", "document_total").join(st, "venue_id")
    width = (F.col("hi") - F.col("lo")) / bins
    idx = F.when(width > 0, F.least(F.floor((x - F.col("lo")) / width) + 1, F.lit(bins))).otherwise(F.lit(1))
    counts = j.groupBy("venue_id", idx.cast("int").alias("bin")).agg(F.count("*").alias("n"))
    grid = st.select("venue_id", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    w2 = (F.col("hi") - F.col("lo")) / bins
    null_d = F.lit(None).cast("double")
    hist = grid.join(counts, ["venue_id", "bin"], "left").select(
        "venue_id", F.lit("bin").alias("kind"), "bin",
        (F.col("lo") + (F.col("bin") - 1) * w2).alias("lo"), (F.col("lo") + F.col("bin") * w2).alias("hi"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), null_d.alias("q1"), null_d.alias("median"),
        null_d.alias("q3"), null_d.alias("whisker_lo"), null_d.alias("whisker_hi"))
    q1, q3 = F.col("q")[0], F.col("q")[2]
    iqr = q3 - q1
    wk = j.groupBy("venue_id").agg(
        F.min(F.when(x >= q1 - 1.5 * iqr, x)).alias("whisker_lo"),
        F.max(F.when(x <= q3 + 1.5 * iqr, x)).alias("whisker_hi"))
    box = st.join(wk, "venue_id").select(
        "venue_id", F.lit("box").alias("kind"), F.lit(0).alias("bin"), "lo", "hi", "n",
        q1.alias("q1"), F.col("q")[1].alias("median"), q3.alias("q3"), "whisker_lo", "whisker_hi")
    return hist.unionByName(box)


def composition_noise(daily: DataFrame, train_share: float = 0.8) -> DataFrame:
    """Error floor of the daily average ticket over each venue's last days: mean of std / sqrt(n)."""
    w = Window.partitionBy("venue_id").orderBy("ticket_date")
    n = F.count("*").over(Window.partitionBy("venue_id"))
    d = daily.select("*", (F.row_number().over(w) - 1).alias("_i"), n.alias("_n"))
    d = d.filter(F.col("_i") >= F.floor(F.col("_n") * train_share)).filter(F.col("n_tickets") >= 2)
    return d.groupBy("venue_id").agg(F.count("*").alias("n_days"),
                                     F.avg(F.col("std_ticket") / F.sqrt("n_tickets")).alias("floor"))


def approx_ticket_quantiles(tickets: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th, 90th and 99th percentiles of ticket totals per venue and month."""
    q = F.percentile_approx("document_total", [0.1, 0.5, 0.9, 0.99], accuracy)
    g = tickets.groupBy("venue_id", F.trunc("ticket_date", "month").alias("month")).agg(
        F.count("*").alias("n"), q.alias("q"))
    return g.select("venue_id", "month", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(["q10", "q50", "q90", "q99"])])


def approx_distinct_documents(till: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct documents per venue and month over all export copies."""
    return till.groupBy("venue_id", F.trunc("ticket_date", "month").alias("month")).agg(
        F.approx_count_distinct("document_id", rsd).alias("approx_documents"), F.count("*").alias("n_rows"))


def day_lookups(state: DataFrame) -> DataFrame:
    """Per venue and booking date: bookings not cancelled, covers and their sorted distinct times."""
    s = state.filter(F.col("status") != "cancelada")
    return s.groupBy("venue_id", "booking_date").agg(
        F.count("*").alias("n_bookings"), F.coalesce(F.sum("covers"), F.lit(0)).cast("bigint").alias("covers"),
        F.array_sort(F.collect_set("booking_time")).alias("times"))


def monday(c: str) -> F.Column:
    """The Monday that opens the week of date column ``c``."""
    return F.date_sub(F.col(c), weekday0(F.col(c)))


def venue_weekly_digest(tickets: DataFrame, bookings: DataFrame, tips: DataFrame, reviews: DataFrame) -> DataFrame:
    """Weekly (Monday) revenue, tickets, bookings, no-show rate, tips and review sentiment per venue."""
    t = tickets.groupBy("venue_id", monday("ticket_date").alias("week")).agg(
        F.sum(money(F.col("document_total"))).cast("double").alias("revenue"), F.count("*").alias("n_tickets"))
    g = F.col("status_group")
    b = bookings.groupBy("venue_id", monday("reservation_date").alias("week")).agg(
        F.count("*").alias("n_bookings"), F.count_if(g == "no_show").alias("_ns"),
        F.count_if(g.isin(RESOLVED)).alias("_res"))
    tp = dated_tips(tips, tickets).groupBy("venue_id", monday("ticket_date").alias("week")).agg(
        F.sum("tip").alias("tips"))
    r = reviews.groupBy("venue_id", monday("review_date").alias("week")).agg(
        F.count("*").alias("n_reviews"), F.avg("rating").alias("mean_rating"))
    k = ["venue_id", "week"]
    out = t.join(b, k, "left").join(tp, k, "left").join(r, k, "left")
    return out.select(*k, "revenue", "n_tickets", F.coalesce("n_bookings", F.lit(0)).alias("n_bookings"),
                      F.when(F.col("_res") > 0, 100.0 * F.col("_ns") / F.col("_res")).alias("no_show_rate"),
                      "tips", F.coalesce("n_reviews", F.lit(0)).alias("n_reviews"), "mean_rating")


def context_effects(master: DataFrame) -> DataFrame:
    """Mean revenue and day count by holiday and event class, overall and within each weekday."""
    cls = F.when(F.col("event_name") == "sin_evento", F.lit("sin_evento")).otherwise(F.col("event_intensity").cast("string"))
    hol = F.when(F.col("holiday_name") == "sin_festivo", F.lit("sin_festivo")).otherwise(F.lit("festivo"))
    d = master.select("revenue", weekday0(F.col("date")).alias("wd"), F.explode(F.array(
        F.struct(F.lit("holiday").alias("factor"), hol.alias("level")),
        F.struct(F.lit("event").alias("factor"), cls.alias("level")))).alias("k"))
    overall = d.groupBy("k.factor", "k.level").agg(F.count("*").alias("n_days"), F.avg("revenue").alias("mean_revenue"))
    overall = overall.select("factor", "level", F.lit(None).cast("int").alias("weekday"), "n_days", "mean_revenue")
    by_wd = d.groupBy("k.factor", "k.level", "wd").agg(F.count("*").alias("n_days"), F.avg("revenue").alias("mean_revenue"))
    by_wd = by_wd.select("factor", "level", F.col("wd").cast("int").alias("weekday"), "n_days", "mean_revenue")
    return overall.unionByName(by_wd)


def daily_booking_pivot(bookings: DataFrame, statuses=("completada", "cancelada", "no_show", "pendiente", "liberada")) -> DataFrame:
    """Per venue and day, bookings with a reference code and covers per status group, zero-filled."""
    g = F.col("status_group")
    aggs = []
    for s in statuses:
        aggs.append(F.count_if((g == s) & F.col("reference_code").isNotNull()).alias(f"n_{s}"))
        aggs.append(F.coalesce(F.sum(F.when(g == s, F.col("people"))), F.lit(0)).cast("bigint").alias(f"covers_{s}"))
    return bookings.groupBy("venue_id", F.col("reservation_date").alias("date")).agg(*aggs)


def reconcile_sales(sales: DataFrame, tickets: DataFrame) -> DataFrame:
    """Amount of every article sales report beside the till tickets of the same venue and days.

    Tickets are summed per day first, and each report is joined through its days, so
    overlapping reports count their tickets in full and no range is compared row by row.
    """
    keys = ["venue_id", "report_start", "report_end"]
    reports = sales.groupBy(*keys).agg(F.sum("amount").alias("sales_amount"))
    daily = tickets.groupBy("venue_id", F.col("ticket_date").alias("day")).agg(F.sum("document_total").cast("double").alias("_till"))
    days = F.when(F.col("report_start") <= F.col("report_end"), F.sequence("report_start", "report_end"))
    by_day = reports.select(*keys, "sales_amount", F.explode_outer(days).alias("day")).join(daily, ["venue_id", "day"], "left")
    out = by_day.groupBy(*keys).agg(F.first("sales_amount").alias("sales_amount"), F.coalesce(F.sum("_till"), F.lit(0.0)).alias("till_amount"),
                                    F.count_if(F.col("day").isNotNull() & F.col("_till").isNull()).alias("days_without_tickets"))
    gap = F.col("sales_amount") - F.col("till_amount")
    return out.select("*", gap.alias("difference"), F.when(F.col("till_amount") != 0, 100 * gap / F.col("till_amount")).alias("difference_pct"))
