"""Leakage-safe feature tables of the daily series.

History features look only at rows at least ``horizon`` rows back, so
changing a later row never changes an earlier row's features. Positions are
open days (rows), not calendar days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.stats import weekday0
from .calendar import calendar_features, holiday_adjacency, weather_flags
from .gold import advance_bookings

LAGS = (1, 3, 7, 14, 21, 28)
MEAN_WINDOWS = (3, 7, 14, 28, 90)
SPREAD_WINDOWS = (7, 14, 28)


def history_columns(col: str, keys: list[str], order: str, horizon: int = 1, lags=LAGS,
                    mean_windows=MEAN_WINDOWS, spread_windows=SPREAD_WINDOWS, prefix: str = "") -> list:
    """Lags and trailing statistics of ``col`` using only rows ``horizon`` or more back."""
    w = Window.partitionBy(*keys).orderBy(order)
    x = F.col(col).cast("double")
    out = [F.lag(x, horizon + k - 1).over(w).alias(f"{prefix}lag_{k}") for k in lags]

    def frame(n):
        return w.rowsBetween(-(horizon + n - 1), -horizon)

    def guard(n, expr):
        return F.when(F.count(x).over(frame(n)) >= max(2, n // 3), expr)

    out += [guard(n, F.avg(x).over(frame(n))).alias(f"{prefix}mean_{n}") for n in mean_windows]
    out += [guard(n, F.stddev_samp(x).over(frame(n))).alias(f"{prefix}std_{n}") for n in spread_windows]
    out += [guard(n, F.sum(x).over(frame(n))).alias(f"{prefix}sum_{n}") for n in spread_windows]
    if 7 in mean_windows and 28 in mean_windows:
        out.append((guard(7, F.avg(x).over(frame(7))) - guard(28, F.avg(x).over(frame(28)))).alias(f"{prefix}trend"))
    return out


def revenue_history_features(daily: DataFrame, horizon: int = 1) -> DataFrame:
    """Horizon-aware lags and trailing statistics of daily revenue per venue."""
    return daily.select("venue_id", "ticket_date",
                        *history_columns("revenue", ["venue_id"], "ticket_date", horizon))


def same_slot_count(bookings: DataFrame) -> DataFrame:
    """For each booking, the other bookings of the same venue, service day and shift."""
    w = Window.partitionBy("venue_id", F.to_date("service_ts"), "shift")
    return bookings.select("booking_id", (F.count("*").over(w) - 1).alias("same_slot"))


NUMERIC_DRIVERS = ["n_completed", "covers_completed", "temperature_mean", "precipitation_mm", "sunshine_h",
                   "event_intensity"]
CATEGORICAL_DRIVERS = ["is_weekend", "holiday_name"]


def explain_drivers(master: DataFrame, numeric=NUMERIC_DRIVERS, categorical=CATEGORICAL_DRIVERS) -> DataFrame:
    """Place each driver's value on a venue's latest day within that venue's history."""
    last = master.groupBy("venue_id").agg(F.max("date").alias("_last"))
    long = master.select("venue_id", "date", F.explode(F.array(
        *[F.struct(F.lit(d).alias("driver"), F.col(d).cast("double").alias("num"), F.col(d).cast("string").alias("value"),
                   F.lit(True).alias("numeric")) for d in numeric],
        *[F.struct(F.lit(d).alias("driver"), F.lit(None).cast("double").alias("num"), F.col(d).cast("string").alias("value"),
                   F.lit(False).alias("numeric")) for d in categorical])).alias("k")).select("venue_id", "date", "k.*")
    long = long.join(last, "venue_id")
    today = long.filter(F.col("date") == F.col("_last")).select(
        "venue_id", "driver", F.col("date").alias("_d"), F.col("num").alias("_v"), F.col("value").alias("_s"), "numeric")
    hist = long.filter(F.col("date") != F.col("_last")).select("venue_id", "driver", "num", "value")
    j = today.join(hist, ["venue_id", "driver"], "left")
    g = j.groupBy("venue_id", "driver", "_d", "_v", "_s", "numeric").agg(
        F.count("num").alias("_hn"), F.count_if(F.col("num") < F.col("_v")).alias("_below"),
        F.count("value").alias("_hc"), F.count_if(F.col("value") == F.col("_s")).alias("_same"))
    pct = F.when(F.col("numeric"), F.try_divide(100.0 * F.col("_below"), F.col("_hn"))).otherwise(
        F.try_divide(100.0 * F.col("_same"), F.col("_hc")))
    g = g.withColumn("pct_below", F.when(F.col("numeric") & F.col("_v").isNull(), F.lit(None)).otherwise(pct))
    level = F.when(~F.col("numeric") | F.col("pct_below").isNull(), F.lit(None)).when(
        F.col("pct_below") >= 75, "high").when(F.col("pct_below") <= 25, "low").otherwise("typical")
    return g.select("venue_id", F.col("_d").alias("date"), "driver", F.col("_s").alias("value"), "pct_below",
                    level.alias("level"))


# Same-day outcomes of a day; never used as inputs for that day's forecast.
SAME_DAY_OUTCOMES = ["n_tickets", "avg_ticket", "median_ticket", "n_completed", "n_cancelled", "n_no_show",
                     "n_released", "covers_completed", "resolved", "no_show_rate", "cancel_rate", "released_rate"]


def _context_columns(master: DataFrame, weather: DataFrame, holidays: DataFrame, bookings_all: DataFrame,
                     weekend_days) -> DataFrame:
    m = master.join(weather.select("venue_id", "date", "temperature_max", "temperature_min", "rain_mm",
                                   "wind_speed_max"), ["venue_id", "date"], "left")
    adj = holiday_adjacency(master.select("venue_id", "date"), holidays)
    adv = advance_bookings(bookings_all).withColumnRenamed("reservation_date", "date")
    m = m.join(adj, ["venue_id", "date"], "left").join(adv, ["venue_id", "date"], "left")
    m = calendar_features(m).withColumn("month", F.month("date"))
    wd = weekday0(F.col("date"))
    flags = weather_flags(F.col("temperature_max"), F.col("temperature_min"), F.col("precipitation_mm"))
    dummies = [(wd == i).cast("int").alias(f"wd_{i}") for i in range(7)]
    return m.select("*", *flags, *dummies, wd.isin(list(weekend_days)).cast("int").alias("weekend"),
                    (F.col("event_name") != "sin_evento").cast("int").alias("has_event"))


CONTEXT_FEATURES = ["year", "iso_week", "quarter", "day_of_year", "weekday", "month", "doy_sin", "doy_cos",
                    "dow_sin", "dow_cos", *[f"wd_{i}" for i in range(7)], "weekend", "is_holiday_i", "holiday_tomorrow_i", "holiday_yesterday_i",
                    "bridge_i", "has_event", "event_intensity", "temperature_mean", "temperature_max",
                    "temperature_min", "precipitation_mm", "rain_mm", "wind_speed_max", "sunshine_h", "temp_range",
                    "rainy", "hot", "cold", "n_advance", "covers_advance", "large_groups", "mean_lead_days"]


def _with_int_flags(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.coalesce(F.col(c).cast("int"), F.lit(0)).alias(f"{c}_i")
                            for c in ["is_holiday", "holiday_tomorrow", "holiday_yesterday", "bridge"]])


def revenue_history(horizon: int = 1) -> list:
    """History columns of the revenue model."""
    return history_columns("revenue", ["venue_id"], "date", horizon)


def ticket_history(horizon: int = 1) -> list:
    """History columns of the average-ticket model; the rows need ``_avg``, the day's average ticket."""
    sources = [("_avg", "ticket_"), ("revenue", "revenue_"), ("n_tickets", "count_"), ("median_ticket", "median_")]
    return [column for name, prefix in sources
            for column in history_columns(name, ["venue_id"], "date", horizon, lags=(1, 7), mean_windows=(7, 28), spread_windows=(7,), prefix=prefix)]


def revenue_features(master: DataFrame, weather: DataFrame, holidays: DataFrame, bookings_all: DataFrame,
                     horizon: int = 1, weekend_days=(4, 5), with_history: bool = True) -> DataFrame:
    """Daily revenue feature table per venue: calendar, holidays, events, weather, advance bookings and history."""
    m = _with_int_flags(_context_columns(master, weather, holidays, bookings_all, weekend_days))
    hist = revenue_history(horizon) if with_history else []
    return m.select("venue_id", "date", F.col("revenue").alias("target"), *CONTEXT_FEATURES, *hist)


def ticket_features(master: DataFrame, weather: DataFrame, holidays: DataFrame, bookings_all: DataFrame,
                    horizon: int = 1, weekend_days=(5, 6), with_history: bool = True) -> DataFrame:
    """Daily average-ticket feature table with history of ticket, revenue, ticket count and median."""
    m = _with_int_flags(_context_columns(master, weather, holidays, bookings_all, weekend_days))
    m = m.withColumn("_avg", F.col("revenue") / F.col("n_tickets"))
    hist = ticket_history(horizon) if with_history else []
    return m.select("venue_id", "date", F.col("_avg").alias("target"), *CONTEXT_FEATURES, *hist)
