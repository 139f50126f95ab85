"""Calendar context: events by day, holidays, coverage, gaps, periods and climatology.

Interval joins are written as a day expansion followed by an equi-join, so
Catalyst plans hash or sort-merge joins instead of nested loops. Intervals are
days to weeks long, so the expansion is bounded.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.stats import weekday0
from .silver import holiday_names


def holiday_dates(holidays: DataFrame) -> DataFrame:
    """Distinct holiday dates (is_holiday = 1) as ``date``."""
    return holidays.filter(F.col("is_holiday") == 1).select(F.col("holiday_date").alias("date")).distinct()


def event_days(events: DataFrame, excluded_categories=(), keep_null_intensity: bool = True) -> DataFrame:
    """One row per (event, covered day); a null end is the start, start after end is left out."""
    e = events
    if excluded_categories:
        e = e.filter(~F.coalesce(F.col("category").isin(list(excluded_categories)), F.lit(False)))
    if not keep_null_intensity:
        e = e.filter(F.col("suggested_intensity").isNotNull())
    end = F.coalesce("end_date", "start_date")
    e = e.filter(F.col("start_date") <= end)
    return e.select("venue_id", "event_id", "event_name", "category",
                    F.col("suggested_intensity").alias("intensity"),
                    F.explode(F.sequence(F.col("start_date"), end)).alias("date"))


def daily_events(events: DataFrame, excluded_categories=("obras",)) -> DataFrame:
    """Per (venue_id, date): number of events and the one with the largest absolute intensity."""
    d = event_days(events, excluded_categories, keep_null_intensity=False)
    pick = F.min(F.struct((-F.abs("intensity")).alias("a"), (-F.col("intensity")).alias("b"),
                          "event_id", "event_name", "intensity")).alias("_p")
    out = d.groupBy("venue_id", "date").agg(F.count("*").alias("n_events"), pick)
    return out.select("venue_id", "date", "n_events", F.col("_p.event_id").alias("event_id"),
                      F.col("_p.event_name").alias("event_name"), F.col("_p.intensity").alias("intensity"))


def holiday_adjacency(ticket_days: DataFrame, holidays: DataFrame) -> DataFrame:
    """Holiday, day-before, day-after and bridge flags per (venue_id, date) with tickets."""
    h = F.broadcast(holiday_dates(holidays).withColumn("_h", F.lit(True)))
    d = ticket_days.select("venue_id", "date").distinct()

    def flag(shift: int, name: str):
        return h.select(F.date_add("date", -shift).alias("date"), F.col("_h").alias(name))

    out = (d.join(flag(0, "is_holiday"), "date", "left")
           .join(flag(1, "holiday_tomorrow"), "date", "left")
           .join(flag(-1, "holiday_yesterday"), "date", "left"))
    cols = ["is_holiday", "holiday_tomorrow", "holiday_yesterday"]
    out = out.select("venue_id", "date", *[F.coalesce(c, F.lit(False)).alias(c) for c in cols])
    wd = weekday0(F.col("date"))
    return out.withColumn("bridge", ((wd == 0) & F.col("holiday_tomorrow")) | ((wd == 4) & F.col("holiday_yesterday")))


def events_on_dates(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Events active on each requested (venue_id, date), with calendar coverage of the date."""
    req = requests.select("venue_id", "date").distinct()
    days = event_days(events)
    span = events.groupBy("venue_id").agg(
        F.min("start_date").alias("_lo"), F.max(F.coalesce("end_date", "start_date")).alias("_hi"))
    j = req.join(days, ["venue_id", "date"], "left").join(span, "venue_id", "left")
    covered = F.coalesce((F.col("date") >= F.col("_lo")) & (F.col("date") <= F.col("_hi")), F.lit(False))
    return j.select("venue_id", "date", "event_id", "event_name", "category", "intensity", covered.alias("covered"))


def missing_days(ticket_days: DataFrame, holidays: DataFrame) -> DataFrame:
    """Calendar days between each venue's first and last ticket day that have no ticket."""
    d = ticket_days.select("venue_id", "date").distinct()
    span = d.groupBy("venue_id").agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    spine = span.select("venue_id", F.explode(F.sequence("lo", "hi")).alias("date"))
    gaps = spine.join(d, ["venue_id", "date"], "left_anti")
    names = F.broadcast(holiday_names(holidays).withColumnRenamed("holiday_date", "date"))
    return gaps.join(names, "date", "left").select(
        "venue_id", "date", weekday0(F.col("date")).alias("weekday"), "holiday_name")


def report_gaps(reports: DataFrame) -> DataFrame:
    """Missing days between consecutive reports of each venue."""
    r = reports.select("venue_id", "report_start", "report_end").distinct()
    w = Window.partitionBy("venue_id").orderBy("report_start", "report_end")
    prev_end = F.max("report_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    r = r.withColumn("previous_end", prev_end)
    gap = F.datediff("report_start", "previous_end") - 1
    return r.filter(gap > 0).select("venue_id", "previous_end", F.col("report_start").alias("next_start"),
                                    gap.cast("int").alias("gap_days"))


def context_coverage(ticket_days: DataFrame, bookings: DataFrame, weather: DataFrame,
                     holidays: DataFrame) -> DataFrame:
    """Date ranges of tickets, bookings and weather per venue, with gaps of context on active days."""
    d = ticket_days.select("venue_id", "date").distinct()
    wd = weather.select("venue_id", "date")
    no_weather = d.join(wd, ["venue_id", "date"], "left_anti").groupBy("venue_id").agg(
        F.count("*").alias("active_without_weather"))
    hol = d.join(F.broadcast(holiday_dates(holidays)), "date", "left_semi").groupBy("venue_id").agg(
        F.count("*").alias("active_holidays"))
    t = d.groupBy("venue_id").agg(F.min("date").alias("first_ticket"), F.max("date").alias("last_ticket"),
                                  F.count("*").alias("active_days"))
    b = bookings.groupBy("venue_id").agg(F.min("reservation_date").alias("first_booking"),
                                         F.max("reservation_date").alias("last_booking"))
    w = weather.groupBy("venue_id").agg(F.min("date").alias("first_weather"), F.max("date").alias("last_weather"))
    out = t.join(b, "venue_id", "left").join(w, "venue_id", "left").join(no_weather, "venue_id", "left") \
        .join(hol, "venue_id", "left")
    return out.select("venue_id", "first_ticket", "last_ticket", "first_booking", "last_booking",
                      "first_weather", "last_weather", "active_days",
                      F.coalesce("active_without_weather", F.lit(0)).alias("active_without_weather"),
                      F.coalesce("active_holidays", F.lit(0)).alias("active_holidays"))


CLIMATE_FIELDS = ["temperature_mean", "temperature_max", "temperature_min", "precipitation_mm", "rain_mm",
                  "wind_speed_max", "sunshine_h"]


def _doy_offsets(window_days: int) -> list[int]:
    near = list(range(-window_days, window_days + 1))
    far = list(range(365 - window_days, 366))
    return near + far + [-x for x in far]


def climatology(weather: DataFrame, targets: DataFrame, window_days: int = 7) -> DataFrame:
    """Expected weather for each (venue_id, date) target from same-season days of the venue's history.

    History days are those whose day-of-year distance d has min(d, 365 - d) <=
    window_days; without any, all the venue's days. The band is enumerated as
    day-of-year offsets, so the join is an equi-join on (venue_id, doy).
    """
    hist = weather.select("venue_id", F.dayofyear("date").alias("doy"), F.year("date").alias("year"),
                          *CLIMATE_FIELDS)
    by_doy = hist.groupBy("venue_id", "doy", "year").agg(
        F.count("*").alias("n"),
        *[F.sum(c).alias(f"s_{c}") for c in CLIMATE_FIELDS],
        *[F.count(c).alias(f"c_{c}") for c in CLIMATE_FIELDS])
    tg = targets.select("venue_id", "date").distinct().withColumn("_tdoy", F.dayofyear("date"))
    offs = F.array(*[F.lit(o) for o in _doy_offsets(window_days)])
    cand = tg.select("venue_id", "date", "_tdoy", F.explode(offs).alias("_off"))
    cand = cand.withColumn("doy", F.col("_tdoy") + F.col("_off")).filter("doy between 1 and 366")
    d = F.abs(F.col("_tdoy") - F.col("doy"))
    cand = cand.filter(F.least(d, 365 - d) <= window_days).select("venue_id", "date", "doy").distinct()
    near = cand.join(by_doy, ["venue_id", "doy"])
    agg_exprs = [F.sum("n").alias("n_days"), F.count_distinct("year").alias("n_years"),
                 *[(F.sum(f"s_{c}") / F.sum(f"c_{c}")).alias(c) for c in CLIMATE_FIELDS]]
    near_agg = near.groupBy("venue_id", "date").agg(*agg_exprs)
    all_agg = by_doy.groupBy("venue_id").agg(*agg_exprs)
    fallback = tg.join(near_agg, ["venue_id", "date"], "left_anti").join(all_agg, "venue_id")
    cols = ["venue_id", "date", *CLIMATE_FIELDS, "n_days", "n_years"]
    return near_agg.select(*cols).unionByName(fallback.select(*cols))


def climatology_targets(weather: DataFrame, horizon_days: int = 60) -> DataFrame:
    """Every date from the day after each venue's last weather day through ``horizon_days`` later."""
    last = weather.groupBy("venue_id").agg(F.max("date").alias("_last"))
    return last.select("venue_id", F.explode(F.sequence(F.date_add("_last", 1),
                                                         F.date_add("_last", horizon_days))).alias("date"))


def calendar_features(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Year, ISO week, quarter, day of year, weekday (Monday 0) and cyclic terms."""
    d = F.col(date_col)
    doy = F.dayofyear(d)
    wd = weekday0(d)
    return df.select(
        "*", F.year(d).alias("year"), F.weekofyear(d).alias("iso_week"), F.quarter(d).alias("quarter"),
        doy.alias("day_of_year"), wd.alias("weekday"),
        F.sin(2 * math.pi * doy / 365.25).alias("doy_sin"), F.cos(2 * math.pi * doy / 365.25).alias("doy_cos"),
        F.sin(2 * math.pi * wd / 7).alias("dow_sin"), F.cos(2 * math.pi * wd / 7).alias("dow_cos"))


# Labels of the suggested event intensities, from -2 to 3.
EVENT_CLASSES = {-2: "muy_negativo", -1: "negativo", 0: "neutro", 1: "positivo", 2: "alto", 3: "muy_alto"}


def event_class(intensity, has_event) -> F.Column:
    m = F.create_map(*[F.lit(x) for kv in EVENT_CLASSES.items() for x in kv])
    return F.when(~has_event, F.lit("sin_evento")).otherwise(F.element_at(m, intensity.cast("int")))


def weather_flags(tmax, tmin, precip) -> list:
    """Temperature range and 0/1 flags for rain, heat (max >= 30) and cold (min <= 5); null gives 0."""
    return [
        (tmax - tmin).alias("temp_range"),
        F.coalesce((precip > 0).cast("int"), F.lit(0)).alias("rainy"),
        F.coalesce((tmax >= 30).cast("int"), F.lit(0)).alias("hot"),
        F.coalesce((tmin <= 5).cast("int"), F.lit(0)).alias("cold"),
    ]


def calendar_weather_features(master: DataFrame, weather: DataFrame) -> DataFrame:
    """Calendar terms, weather flags and event class for every gold day."""
    m = master.join(weather.select("venue_id", "date", "temperature_max", "temperature_min"),
                    ["venue_id", "date"], "left")
    c = calendar_features(m)
    return c.select(
        "venue_id", "date", "year", "iso_week", "quarter", "day_of_year", "weekday",
        "doy_sin", "doy_cos", "dow_sin", "dow_cos",
        *weather_flags(F.col("temperature_max"), F.col("temperature_min"), F.col("precipitation_mm")),
        event_class(F.col("event_intensity"), F.col("event_name") != "sin_evento").alias("event_class"))


def sales_periods(sales: DataFrame) -> DataFrame:
    """Distinct report periods per venue, numbered 0.. by report_start as period_index."""
    p = sales.select("venue_id", "report_start", "report_end").distinct()
    w = Window.partitionBy("venue_id").orderBy("report_start", "report_end")
    return p.withColumn("period_index", (F.row_number().over(w) - 1).cast("int"))


def period_days(periods: DataFrame) -> DataFrame:
    return periods.select("*", F.explode(F.sequence("report_start", "report_end")).alias("date"))


def assign_period(requests: DataFrame, periods: DataFrame) -> DataFrame:
    """The report period containing each (venue_id, date), or a projected 7-day period after the last one."""
    req = requests.select("venue_id", "date").distinct()
    p = periods.select("venue_id", "report_start", "report_end").distinct()
    days = period_days(p)
    hit = req.join(days, ["venue_id", "date"]).groupBy("venue_id", "date").agg(
        F.max(F.struct("report_start", "report_end")).alias("_p"))
    last = p.groupBy("venue_id").agg(F.max("report_end").alias("_last"))
    j = req.join(hit, ["venue_id", "date"], "left").join(last, "venue_id", "left")
    after = F.col("_p").isNull() & (F.col("date") > F.col("_last"))
    proj_start = F.date_add(F.col("_last"), (1 + 7 * F.floor((F.datediff("date", "_last") - 1) / 7)).cast("int"))
    start = F.when(F.col("_p").isNotNull(), F.col("_p.report_start")).when(after, proj_start)
    end = F.when(F.col("_p").isNotNull(), F.col("_p.report_end")).when(after, F.date_add(proj_start, 6))
    projected = F.when(F.col("_p").isNotNull(), F.lit(False)).when(after, F.lit(True))
    return j.select("venue_id", F.col("date").alias("reservation_date"), start.alias("period_start"),
                    end.alias("period_end"), projected.alias("projected"))


def period_calendar(periods: DataFrame, holidays: DataFrame, events: DataFrame) -> DataFrame:
    """Holiday, weekend and event context of each report period."""
    p = periods.select("venue_id", "report_start", "report_end").distinct()
    days = period_days(p)
    hol = F.broadcast(holiday_dates(holidays).withColumn("_hol", F.lit(1)))
    ev = event_days(events)
    per_day = ev.groupBy("venue_id", "date").agg(
        F.count("*").alias("_n"),
        F.max_by("intensity", F.when(F.col("intensity").isNotNull(),
                                     F.struct(F.abs("intensity"), F.col("intensity")))).alias("_int"))
    d = days.join(hol, "date", "left").join(per_day, ["venue_id", "date"], "left")
    wd = weekday0(F.col("date"))
    agg = d.groupBy("venue_id", "report_start", "report_end").agg(
        F.count("*").cast("int").alias("n_days"),
        F.count("_hol").cast("int").alias("holiday_days"),
        F.count_if(wd >= 5).cast("int").alias("weekend_days"),
        F.count("_n").cast("int").alias("event_days"),
        F.avg(F.coalesce("_n", F.lit(0))).alias("mean_daily_events"),
        F.max(F.coalesce("_n", F.lit(0))).alias("max_daily_events"),
        F.avg("_int").alias("mean_intensity"),
        F.max("_int").alias("max_intensity"))
    n_ev = days.join(ev.select("venue_id", "date", "event_id"), ["venue_id", "date"]).groupBy(
        "venue_id", "report_start", "report_end").agg(F.count_distinct("event_id").alias("n_events"))
    out = agg.join(n_ev, ["venue_id", "report_start", "report_end"], "left")
    iso = F.weekofyear("report_start")
    return out.select(
        "venue_id", "report_start", "report_end", "n_days", "holiday_days", "weekend_days", "event_days",
        F.coalesce("n_events", F.lit(0)).alias("n_events"), "mean_daily_events", "max_daily_events",
        "mean_intensity", "max_intensity", iso.alias("iso_week"), F.quarter("report_start").alias("quarter"),
        F.month("report_start").alias("month"),
        F.sin(2 * math.pi * iso / 52).alias("week_sin"), F.cos(2 * math.pi * iso / 52).alias("week_cos"))
