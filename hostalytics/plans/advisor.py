"""Answers to requests put to the adviser: past figures, forecasts of a day, and forecasts of an article.

Models are fitted once, saved with the layer tables and loaded by later runs;
they are fitted anew when a requested venue has none. A day that is already known
is forecast by a model that left out the part of the history the day lies in.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import calendar, features, models
from ..session import layer_dir
from .context import Context
from .layers import read_layer, write_table
from .modelling import article_period_rows, article_table, future_context, period_context, save_days

#: Weather that a request may assume.
ASSUMED = ["temperature_max", "temperature_min", "temperature_mean", "precipitation_mm", "precipitation_hours", "wind_speed_max", "sunshine_h"]
#: Parts into which each venue's days are divided; the models are numbered by the part that they leave out, 0 for none.
PARTS = 5
#: Days after the last known one for which recent history still counts.
NEAR_DAYS = 3
DISTANT = "forecast_sin_historial_reciente"


def history_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, average ticket and tickets of each open day between two requested dates."""
    c = Context(spark, data_dir)
    asked = c.raw.advisor_requests.where("kind = 'historico'").select("request_id", "venue_id", "date_from", F.coalesce("date_to", "date_from").alias("date_to"))
    span = c.master.groupBy("venue_id").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    asked = asked.join(span, "venue_id").select("request_id", "venue_id", F.greatest("date_from", "first").alias("begin"), F.least("date_to", "last").alias("end")).where("begin <= end")
    days = asked.select("request_id", "venue_id", F.explode(F.sequence("begin", "end")).alias("date"))
    return days.join(c.master, ["venue_id", "date"]).select("request_id", "date", "revenue", "avg_ticket", "n_tickets")


def _saved(spark: SparkSession, data_dir: str, name: str, asked: DataFrame, fit) -> DataFrame:
    """The saved models of a name, fitted and saved first if a requested venue has none."""
    folder = layer_dir(spark, data_dir)
    saved = read_layer(spark, name, folder)
    if saved is None or not asked.select("venue_id").distinct().join(saved, "venue_id", "left_anti").isEmpty():
        saved = write_table(spark, fit(), name, folder)
    return saved


def _fit_daily(rows: DataFrame, names: list[str]) -> DataFrame:
    """Models of each venue on all its days and on all but one part of them."""
    fitted = models.fit_ridge_by_group(rows, "venue_id", names, "target", "date", part="part", n_parts=PARTS)
    return fitted.withColumn("model_id", F.col("venue_id") * (PARTS + 1) + F.col("left_out")).drop("left_out")


def _replace(assumed: bool) -> dict[str, Column]:
    """Model inputs under the assumptions of a request (columns ``if_``...), or as they are."""
    if not assumed:
        return {}
    new = {name: F.coalesce(f"if_{name}", name) for name in ("temperature_mean", "temperature_max", "temperature_min", "precipitation_mm", "wind_speed_max", "sunshine_h", "event_intensity")}
    flags = calendar.weather_flags(new["temperature_max"], new["temperature_min"], new["precipitation_mm"])
    changed = F.coalesce("if_temperature_max", "if_temperature_min", "if_precipitation_mm").isNotNull()
    return new | {name: F.when(changed, flag).otherwise(F.col(name)) for name, flag in zip(("temp_range", "rainy", "hot", "cold"), flags)} | {
        "rain_mm": F.coalesce("if_precipitation_mm", "rain_mm"),
        "has_event": F.when(F.col("if_event_intensity").isNotNull(), (F.col("if_event_intensity") != 0).cast("int")).otherwise(F.col("has_event"))}


def forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the revenue or average ticket of each requested day, as it is and under the assumed weather and event.

    The weather that each forecast starts from is written with its source.
    """
    c, folder = Context(spark, data_dir), layer_dir(spark, data_dir)
    save_days(c)
    c.master = write_table(spark, c.master, "gold_days", folder)
    part = F.ntile(PARTS).over(Window.partitionBy("venue_id").orderBy("date"))
    known = c.master.select("venue_id", "date", part.alias("part"), F.col("revenue").alias("actual_facturacion"), F.col("avg_ticket").alias("actual_ticket"))
    last = known.groupBy("venue_id").agg(F.max("date").alias("last"))
    asked = c.raw.advisor_requests.where("kind in ('facturacion', 'ticket')").select(
        "request_id", "venue_id", "kind", F.col("date_from").alias("date"), *(F.col(name).alias(f"if_{name}") for name in [*ASSUMED, "event_intensity"]))
    asked = asked.join(known, ["venue_id", "date"], "left").join(last, "venue_id", "left")
    n_weather = reduce(Column.__add__, (F.col(f"if_{name}").isNotNull().cast("int") for name in ASSUMED))
    reason = F.when(F.col("last").isNull(), "venue without known days").when(F.col("part").isNull() & ~n_weather.isin(0, len(ASSUMED)), "incomplete weather for an unknown day")
    near = F.datediff("date", "last") <= NEAR_DAYS
    asked = asked.withColumn("reason", reason).withColumn("mode", F.when(F.col("reason").isNotNull(), None).when(F.col("part").isNotNull(), "historical").when(near, "forecast").otherwise(DISTANT))
    asked = write_table(spark, asked, "forecast_requests", folder)

    valid = asked.where("mode is not null")
    days = valid.select("venue_id", "date").distinct()
    unknown, weather = future_context(c, days.join(known, ["venue_id", "date"], "left_anti"))
    # The history of a requested day is what was known after the last open day before it.
    line = days.withColumn("at", F.lit(None).cast("date")).unionByName(known.select("venue_id", "date", F.col("date").alias("at")))
    before = F.last("at", ignorenulls=True).over(Window.partitionBy("venue_id").orderBy("date", F.col("at").asc_nulls_first()))
    before = line.withColumn("before", before).where("at is null").drop("at")

    answers = []
    for kind, build, history, weekend, lower in (("facturacion", features.revenue_features, features.revenue_history, (4, 5), 0.0), ("ticket", features.ticket_features, features.ticket_history, (5, 6), 0.01)):
        own = valid.where(F.col("kind") == kind)
        context = [features.revenue_features(days_of, weather_of, c.raw.holidays, c.bookings_all, weekend_days=weekend, with_history=False)
                   for days_of, weather_of in ((c.master, c.weather), (unknown, weather))]
        states = c.master.withColumn("_avg", F.col("revenue") / F.col("n_tickets")).select("venue_id", F.col("date").alias("before"), *history(0))
        rows = own.join(context[0].unionByName(context[1]).drop("target"), ["venue_id", "date"]).join(before, ["venue_id", "date"]).join(states, ["venue_id", "before"], "left")
        rows = write_table(spark, rows.withColumn("model_id", F.col("venue_id") * (PARTS + 1) + F.coalesce("part", F.lit(0))), f"{kind}_request_rows", folder)
        training = build(c.master, c.weather, c.raw.holidays, c.bookings_all, weekend_days=weekend).join(known.select("venue_id", "date", "part"), ["venue_id", "date"])
        recent = features.CONTEXT_FEATURES + [name for name in states.columns if name not in ("venue_id", "before")]
        for names, chosen, title in ((recent, F.col("mode") != DISTANT, "recent"), (features.CONTEXT_FEATURES, F.col("mode") == DISTANT, "distant")):
            saved = _saved(spark, data_dir, f"{kind}_{title}_models", own, lambda: _fit_daily(training, names)).drop("venue_id")
            for column, assumed in (("prediction", False), ("scenario", True)):
                scored = models.linear_prediction(rows.where(chosen).withColumns(_replace(assumed)), saved, "model_id", names, lower=lower)
                answers.append(scored.select("request_id", F.lit(column).alias("column"), F.col("prediction").alias("value")))
    of = lambda column: F.max(F.when(F.col("column") == column, F.col("value"))).alias(column)
    answers = reduce(DataFrame.unionByName, answers).groupBy("request_id").agg(of("prediction"), of("scenario"))
    source = F.when(F.col("part").isNotNull(), "history").otherwise(F.col("weather_source"))
    write_table(spark, valid.join(weather.select("venue_id", "date", "weather_source"), ["venue_id", "date"], "left").select(
        "request_id", "venue_id", "date", source.alias("weather_source"), F.coalesce(*(f"if_{name}" for name in ASSUMED)).isNotNull().alias("assumed")), "request_weather", folder)
    actual = F.when(F.col("mode") == "historical", F.when(F.col("kind") == "ticket", F.col("actual_ticket")).otherwise(F.col("actual_facturacion")))
    return asked.join(answers, "request_id", "left").select(
        "request_id", "kind", "mode", actual.cast("double").alias("actual"), "prediction", "scenario", (F.col("scenario") - F.col("prediction")).alias("difference"),
        F.when(F.col("mode").isNull(), "rejected").otherwise("ok").alias("status"), "reason")


def article_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the units per day of an article in the report period of each requested day, under the assumed weather and event."""
    c, folder = Context(spark, data_dir), layer_dir(spark, data_dir)
    c.master = write_table(spark, c.master, "gold_days", folder)
    keys, period = ["venue_id", "article_code"], ["report_start", "report_end"]
    asked = c.raw.advisor_requests.where("kind = 'articulo'").select(
        "request_id", *keys, F.col("date_from").alias("date"), *(F.col(name).alias(f"if_{name}") for name in [*ASSUMED, "event_intensity"]))
    periods = calendar.assign_period(asked, c.periods).select(
        "venue_id", F.col("reservation_date").alias("date"), F.col("period_start").alias("report_start"), F.col("period_end").alias("report_end"), "projected")
    last = c.periods.groupBy("venue_id").agg(F.max("report_end").alias("last"))
    sold = c.sales.select(*keys).distinct().withColumn("sold", F.lit(True))
    asked = asked.join(periods, ["venue_id", "date"], "left").join(last, "venue_id", "left").join(sold, keys, "left")
    reason = F.when(F.col("report_start").isNull(), "no report period").when(F.col("sold").isNull(), "article never sold at the venue")
    mode = F.when(F.col("reason").isNotNull(), None).when(~F.col("projected"), "historical").when(F.datediff("report_start", "last") == 1, "forecast").otherwise(DISTANT)
    asked = write_table(spark, asked.withColumn("reason", reason).withColumn("mode", mode), "article_requests", folder)

    table, names = article_table(c, holdout=0, regular_only=False)
    table = write_table(spark, table.select(*keys, *period, "period_index", "target", *names), "article_periods", folder)
    valid = asked.where("mode is not null")
    saved = _saved(spark, data_dir, "article_models", valid, lambda: models.fit_ridge_by_group(table, "venue_id", names, "target", "period_index"))
    past = valid.where("mode = 'historical'").join(table.drop("period_index"), [*keys, *period])
    ahead = valid.where("mode <> 'historical'")
    state = article_period_rows(c, table, 1, False).select(*keys, "art_mean", "lag_1", "ewma")
    ahead = ahead.join(state, keys).join(period_context(c, ahead), ["venue_id", *period])
    for name in ("lag_1", "ewma"):
        ahead = ahead.withColumn(name, F.when(F.col("mode") == DISTANT, F.col("art_mean")).otherwise(F.col(name)))
    rows = past.unionByName(ahead.withColumn("target", F.lit(None).cast("double")).select(*past.columns))
    n_days = F.datediff("report_end", "report_start") + 1
    rows = rows.withColumns({"temperature_mean": F.coalesce("if_temperature_mean", "temperature_mean"), "precipitation_mm": F.coalesce(F.col("if_precipitation_mm") * n_days, "precipitation_mm"),
                             "max_intensity": F.coalesce("if_event_intensity", "max_intensity")})
    answers = models.linear_prediction(rows, saved, "venue_id", names, lower=0.0).select("request_id", F.col("target").alias("actual"), "prediction")
    covered = calendar.period_days(ahead.select("venue_id", *period).distinct()).join(c.master.select("venue_id", "date"), ["venue_id", "date"]).groupBy("venue_id", *period).agg(F.count("*").alias("n_known"))
    open_weather = F.array_contains(F.array(*(F.col(f"if_{name}").isNull() for name in ASSUMED)), True)
    partial = F.col("projected") & open_weather & (F.coalesce("n_known", F.lit(0)) < n_days)
    return asked.join(answers, "request_id", "left").join(covered, ["venue_id", *period], "left").select(
        "request_id", *(F.when(F.col("mode").isNotNull(), F.col(name)).alias(f"period_{name[7:]}") for name in period), "mode", "actual", "prediction",
        F.when(F.col("mode").isNotNull(), partial).alias("partial_context"), F.when(F.col("mode").isNull(), "rejected").otherwise("ok").alias("status"), "reason")
