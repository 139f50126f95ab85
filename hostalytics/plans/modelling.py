"""Model jobs: train per-venue forecasters and the no-show classifier, score and explain them.

Models are fitted on each venue's training rows, saved under the session's
shared work folder (``spark.checkpoint.dir``) and read back before scoring, so
predictions always come from the persisted model.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import calendar, classifier, evaluation, features, gold, linear, models, panel, silver
from ..session import layer_dir, run_dir
from .context import Context
from .layers import read_layer, write_table


def _history_names(df: DataFrame, context: list[str]) -> list[str]:
    return [c for c in df.columns if c not in ("venue_id", "date", "target") and c not in context]


def _save_and_reload(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = run_dir(spark, f"models/{name}")
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def save_days(c: Context) -> None:
    """Write the clean bookings, the weather and the gold days once; feature tables and splits read them several times."""
    _save_bookings(c)
    c.weather = _save_and_reload(c.spark, c.weather, "day_weather")
    c.master = _save_and_reload(c.spark, c.master, "days")


def _daily_model(spark: SparkSession, data_dir: str, kind: str):
    c = Context(spark, data_dir)
    save_days(c)
    build = features.revenue_features if kind == "revenue" else features.ticket_features
    feats = build(c.master, c.weather, c.raw.holidays, c.bookings_all)
    names = features.CONTEXT_FEATURES + _history_names(feats, features.CONTEXT_FEATURES)
    split = evaluation.temporal_holdout(c.master)
    data = _save_and_reload(spark, feats.join(split, ["venue_id", "date"]), f"{kind}_days")  # fitting and scoring read it anew
    train = data.filter(F.col("split") == "train")
    fit = models.fit_ridge_by_group(train, "venue_id", names, "target", "date", allow_mean=(kind == "revenue"))
    coefs = _save_and_reload(spark, fit, kind)
    return c, data, names, coefs


def _forecast(spark: SparkSession, data_dir: str, kind: str, lower: float) -> DataFrame:
    _, data, names, coefs = _daily_model(spark, data_dir, kind)
    test = data.filter(F.col("split") == "test")
    pred = models.linear_prediction(test, coefs, "venue_id", names, lower=lower)
    out = pred.select("venue_id", "date", F.col("target").alias("actual"), "prediction", "model")
    path = run_dir(spark, f"predictions/{kind}")
    out.write.mode("overwrite").parquet(path)
    saved = spark.read.parquet(path)
    evaluation.regression_metrics(saved).write.mode("overwrite").parquet(path + "_metrics")
    return saved


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-venue ridge forecast of daily revenue on the test days, from leakage-free features."""
    return _forecast(spark, data_dir, "revenue", 0.0)


def ticket_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-venue ridge forecast of the daily average ticket on the test days."""
    return _forecast(spark, data_dir, "ticket", 0.01)


ARTICLE_PERIOD_FEATURES = ["holiday_days", "weekend_days", "event_days", "n_events", "mean_daily_events",
                           "max_intensity", "week_sin", "week_cos", "month", "temperature_mean", "precipitation_mm"]


def article_table(c: Context, holdout: int = 6, use_covers: bool = False, regular_only: bool = True) -> tuple[DataFrame, list[str]]:
    """Model rows of every article and period, by default of regularly sold articles only, and the names of the inputs."""
    p = panel.panel_zero_filled(c.sales, c.periods)
    if regular_only:
        p = p.join(panel.select_articles(c.sales, c.periods).select("venue_id", "article_code"),
                   ["venue_id", "article_code"], "left_semi")
    days = (F.datediff("report_end", "report_start") + 1).cast("double")
    p = p.withColumn("target", F.col("units") / days)
    keys = ["venue_id", "article_code"]
    w = Window.partitionBy(*keys).orderBy("period_index")
    p = panel.with_ewma(p.withColumn("lag_1", F.lag("target").over(w)), "target", "period_index", keys)
    n_p = c.periods.groupBy("venue_id").agg(F.count("*").alias("_np"))
    p = p.join(n_p, "venue_id").withColumn("split", F.when(F.col("period_index") >= F.col("_np") - holdout, "test")
                                           .otherwise("train"))
    art_mean = p.filter(F.col("split") == "train").groupBy(*keys).agg(F.avg("target").alias("art_mean"))
    cal = calendar.period_calendar(c.periods, c.raw.holidays, c.raw.local_events)
    exo = gold.period_exogenous(c.periods, c.master).select(
        "venue_id", "report_start", "report_end", "temperature_mean", "precipitation_mm", "covers_completed")
    pk = ["venue_id", "report_start", "report_end"]
    p = p.join(art_mean, keys, "left").join(cal, pk, "left").join(exo, pk, "left")
    p = p.withColumn("max_intensity", F.coalesce("max_intensity", F.lit(0)))
    names = ["art_mean", "lag_1", "ewma", *ARTICLE_PERIOD_FEATURES] + (["covers_completed"] if use_covers else [])
    return p, names


def article_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per day of the selected articles in each venue's last six periods, from a per-venue ridge."""
    c = Context(spark, data_dir)
    p, names = article_table(c)
    train = p.filter(F.col("split") == "train")
    coefs = _save_and_reload(spark, models.fit_ridge_by_group(train, "venue_id", names, "target", "period_index"),
                             "articles")
    test = p.filter(F.col("split") == "test")
    pred = models.linear_prediction(test, coefs, "venue_id", names, lower=0.0)
    out = pred.select("venue_id", "article_code", "period_index", F.col("target").alias("actual"), "prediction")
    path = run_dir(spark, "predictions/articles")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _save_bookings(c: Context) -> None:
    """Write the clean bookings once; from then on all steps of a job read them instead of the exports."""
    columns = [*silver.SILVER_BOOKING_COLUMNS, "reservation_date", "created_date"]
    c.bookings_all = _save_and_reload(c.spark, c.bookings_all.select(*columns), "bookings")
    c.bookings = c.bookings_all if c.cutoff is None else c.bookings_all.filter(F.col("reservation_date") <= F.lit(c.cutoff))


def _noshow_rows(c: Context) -> DataFrame:
    """Model inputs, label and split of the resolved bookings, written once: training goes through them many times."""
    feats = classifier.noshow_features(c.bookings, c.raw.holidays, c.weather)
    resolved = feats.filter(F.col("booking_id").isNotNull() & F.col("status_group").isin("completada", "no_show") & ~F.col("is_walk_in"))
    rows = resolved.withColumn("reservation_date", F.col("date")).withColumn("label", (F.col("status_group") == "no_show").cast("int"))
    return evaluation.noshow_split(_save_and_reload(c.spark, rows, "noshow_rows"))


def _noshow_training(c: Context):
    data = _noshow_rows(c)
    train = data.filter(F.col("split") == "train")
    mode = classifier.zone_mode(train)
    data = data.withColumn("zone", F.coalesce("zone", F.lit(mode)))
    train = data.filter(F.col("split") == "train")
    model, threshold = classifier.fit_noshow(train)
    return data, model, threshold, mode


def _save_noshow(spark: SparkSession, data_dir: str, data: DataFrame, model: PipelineModel, threshold: float, mode: str | None) -> PipelineModel:
    """Save the fitted model; a table beside it tells where it lies and what it knows of the training rows."""
    path = run_dir(spark, "models/noshow")
    model.save(path)
    levels = data.filter(F.col("split") == "train").agg(*(F.collect_set(c).alias(c) for c in classifier.CATEGORICAL))
    facts = levels.select(F.lit(path).alias("path"), F.lit(float(threshold)).alias("threshold"), F.lit(mode).cast("string").alias("usual_zone"), "*")
    write_table(spark, facts, "noshow_model", layer_dir(spark, data_dir))
    return PipelineModel.load(path)


def noshow_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted logistic no-show model: train before the 0.8 date quantile, save it and score the later bookings."""
    c = Context(spark, data_dir)
    data, model, threshold, mode = _noshow_training(c)
    loaded = _save_noshow(spark, data_dir, data, model, threshold, mode)
    test = data.filter(F.col("split") == "test")
    a = classifier.score(model, test).select("booking_id", F.col("score").alias("_a"))
    b = classifier.score(loaded, test).select("booking_id", "label", "score")
    diff = a.join(b, "booking_id").agg(F.max(F.abs(F.col("_a") - F.col("score")))).first()[0]
    if diff is not None and diff > 1e-9:
        raise RuntimeError(f"saved no-show model differs from the fitted one by {diff}")
    out = b.select("booking_id", F.col("label").cast("int").alias("label"), "score",
                   (F.col("score") >= F.lit(threshold)).alias("predicted"))
    return write_table(spark, out, "noshow_predictions", layer_dir(spark, data_dir))


def score_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """No-show risk of bookings after the till cut-off by the saved model, rejecting unseen categories or missing lead time.

    The model is fitted and saved first if none is there.
    """
    c = Context(spark, data_dir)
    _save_bookings(c)
    return _coming_scores(c)


def _coming_scores(c: Context) -> DataFrame:
    folder = layer_dir(c.spark, c.data_dir)
    saved = read_layer(c.spark, "noshow_model", folder)
    if saved is None:
        _save_noshow(c.spark, c.data_dir, *_noshow_training(c))
        saved = read_layer(c.spark, "noshow_model", folder)
    facts = saved.first()
    coming = F.col("reservation_date") > F.lit(c.cutoff)
    # Bookings without a time of service share one slot, whatever their dates.
    slots = c.bookings_all.filter(coming | F.col("service_ts").isNull())
    feats = classifier.noshow_features(slots, c.raw.holidays, c.weather).filter(coming & F.col("booking_id").isNotNull())
    feats = feats.withColumn("zone", F.coalesce("zone", F.lit(facts["usual_zone"])))
    reason = F.lit(None).cast("string")
    for col in reversed(classifier.CATEGORICAL):
        known = F.col(col).isin(facts[col])
        reason = F.when(~F.coalesce(known, F.lit(False)), F.lit(f"unseen {col}")).otherwise(reason)
    reason = F.when(F.col("lead_hours").isNull(), F.lit("missing lead time")).otherwise(reason)
    feats = feats.withColumn("reason", reason)
    ok = classifier.score(PipelineModel.load(facts["path"]), feats.filter(F.col("reason").isNull()))
    scored = ok.select("booking_id", F.lit("scored").alias("status"), F.lit(None).cast("string").alias("reason"), "score")
    rejected = feats.filter(F.col("reason").isNotNull()).select(
        "booking_id", F.lit("rejected").alias("status"), "reason", F.lit(None).cast("double").alias("score"))
    return scored.unionByName(rejected)


def overbooking_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booked and expected covers of every coming service day and shift, from the saved no-show model."""
    c = Context(spark, data_dir)
    _save_bookings(c)
    coming = c.bookings_all.filter((F.col("reservation_date") > F.lit(c.cutoff)) & ~F.coalesce(F.col("status_group").isin("cancelada", "liberada"), F.lit(False)))
    resolved = c.bookings.filter(F.col("status_group").isin("completada", "no_show") & ~F.col("is_walk_in"))
    share = resolved.agg(F.avg((F.col("status_group") == "no_show").cast("double"))).first()[0] or 0.0
    return classifier.expected_covers(coming, _coming_scores(c), share)


SUMMARY_FEATURES = ["temperature_mean", "precipitation_mm", "sunshine_h", "event_intensity", "weekend",
                    "is_holiday_i", "lag_7", "mean_28"]


def _revenue_table(c: Context) -> DataFrame:
    return features.revenue_features(c.master, c.weather, c.raw.holidays, silver.dedupe_bookings(c.raw.bookings))


LOGIT_FEATURES = ["people", "log_lead", "hour", "same_slot", "weekday"]


def _logit_rows(c: Context) -> DataFrame:
    feats = classifier.noshow_features(c.bookings, c.raw.holidays, c.weather)
    booked = feats.filter(F.col("booking_id").isNotNull() & ~F.col("is_walk_in"))  # a walk-in can't fail to show up
    return booked.filter(F.col("status_group").isin("completada", "no_show") & F.col("lead_hours").isNotNull()).withColumn(
        "label", (F.col("status_group") == "no_show").cast("double"))


def _saved_logit_rows(c: Context) -> DataFrame:
    """Complete model rows, written once: a fit goes through them many times."""
    return _save_and_reload(c.spark, _logit_rows(c).select("label", *LOGIT_FEATURES).dropna(), "logit_rows")


def linear_model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """OLS of daily revenue and L2 logistic no-show model with standard errors, p-values and fit criteria."""
    c = Context(spark, data_dir)
    rows = linear.ols_summary(_revenue_table(c), SUMMARY_FEATURES, "target", "ols_revenue")
    rows += linear.logistic_summary(_saved_logit_rows(c), LOGIT_FEATURES, "label", "logit_noshow")
    return spark.createDataFrame(rows, "model string, kind string, term string, estimate double, std_error double, "
                                       "statistic double, p_value double")


def logistic_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward and backward selection of no-show logistic terms by AIC (margins 3 and 10)."""
    rows = _saved_logit_rows(Context(spark, data_dir))
    out = []
    for method in ("forward", "backward"):
        out += [(m, "aic", s, a, t, v) for (m, s, a, t, v) in linear.select_logistic(rows, LOGIT_FEATURES, "label", method)]
    return spark.createDataFrame(out, "method string, criterion string, step int, action string, term string, value double")


def stepwise_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward, backward and stepwise selection of revenue terms by AIC and BIC."""
    c = Context(spark, data_dir)
    t = _revenue_table(c)
    cands = SUMMARY_FEATURES + ["rainy", "hot", "cold", "has_event", "lag_1", "doy_sin", "doy_cos", "n_advance"]
    t = t.select(*cands, "target").dropna().cache()
    rows = []
    for crit in ("aic", "bic"):
        for method in ("forward", "backward", "stepwise"):
            rows += [(m, crit, s, a, term, v) for (m, s, a, term, v) in linear.select_terms(t, cands, "target", method, crit)]
    t.unpersist()
    return spark.createDataFrame(rows, "method string, criterion string, step int, action string, term string, value double")


def kfold_scores(spark: SparkSession, data_dir: str, n_folds: int = 5) -> DataFrame:
    """R-squared per contiguous date fold for OLS and ROC-AUC per stratified fold for the logistic model."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import VectorAssembler
    c = Context(spark, data_dir)
    t = _revenue_table(c)
    day = F.datediff("date", F.lit("1970-01-01")).cast("double")
    edges = t.agg(F.percentile_approx(day, [i / n_folds for i in range(1, n_folds)], 10000)).first()[0]
    fold = F.lit(n_folds - 1)
    for i in reversed(range(n_folds - 1)):
        fold = F.when(day <= edges[i], F.lit(i)).otherwise(fold)
    rows = linear.fold_r2(t.withColumn("_fold", fold), SUMMARY_FEATURES, "target", "_fold")
    lr_rows = _logit_rows(c).select("booking_id", "label", *LOGIT_FEATURES).dropna()
    lr_rows = VectorAssembler(inputCols=LOGIT_FEATURES, outputCol="features").transform(lr_rows)
    lr_rows = linear.stratified_folds(lr_rows, "booking_id", "label", n_folds).cache()
    ev = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction", metricName="areaUnderROC")
    for f in range(n_folds):
        m = LogisticRegression(labelCol="label", regParam=0.01, maxIter=50).fit(lr_rows.filter(F.col("_fold") != f))
        auc = ev.evaluate(m.transform(lr_rows.filter(F.col("_fold") == f)))
        rows.append(("logit", f, "roc_auc", float(auc)))
    lr_rows.unpersist()
    return spark.createDataFrame(rows, "model string, fold int, metric string, value double")


def permutation_importance(spark: SparkSession, data_dir: str, repeats: int = 10) -> DataFrame:
    """Mean and spread of the test MAE increase when each input of the revenue model is shuffled within a venue."""
    _, data, names, coefs = _daily_model(spark, data_dir, "revenue")
    test = data.filter(F.col("split") == "test")
    base = models.linear_prediction(test, coefs, "venue_id", names, keep_model=True)
    return evaluation.shuffled_input_loss(base, names, repeats)


WEATHER = ["temperature_mean", "temperature_max", "temperature_min", "precipitation_mm", "rain_mm", "wind_speed_max", "sunshine_h"]


def expected_weather(c: Context, dates: DataFrame) -> DataFrame:
    """Weather of each (venue_id, date) with its source: the venue's own record, else its climatology."""
    hist = c.weather.select("venue_id", "date", *WEATHER, F.lit("history").alias("weather_source"))
    clim = calendar.climatology(c.weather, dates.join(hist.select("venue_id", "date"), ["venue_id", "date"], "left_anti"))
    known = hist.unionByName(clim.select("venue_id", "date", *WEATHER, F.lit("climatology").alias("weather_source")))
    return dates.join(known, ["venue_id", "date"], "left")


def future_context(c: Context, dates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows shaped like the gold table, and a weather table, for requested (venue_id, date) without tickets."""
    w = expected_weather(c, dates)
    names = silver.holiday_names(c.raw.holidays).withColumnRenamed("holiday_date", "date")
    ev = calendar.daily_events(c.raw.local_events).select("venue_id", "date", F.col("event_name").alias("_ev"),
                                                          F.col("intensity").alias("_int"))
    m = dates.join(w.select("venue_id", "date", "temperature_mean", "precipitation_mm", "sunshine_h"), ["venue_id", "date"], "left")
    m = m.join(F.broadcast(names), "date", "left").join(ev, ["venue_id", "date"], "left").select(
        "venue_id", "date", F.lit(None).cast("double").alias("revenue"), "temperature_mean", "precipitation_mm",
        "sunshine_h", F.coalesce("holiday_name", F.lit("sin_festivo")).alias("holiday_name"),
        F.coalesce("_ev", F.lit("sin_evento")).alias("event_name"),
        F.coalesce("_int", F.lit(0)).cast("bigint").alias("event_intensity"))
    return m, w


def score_daily(spark: SparkSession, data_dir: str, near_days: int = 3, far_days=(14, 30), backtest_days: int = 7) -> DataFrame:
    """Score requested dates per venue: known days as backtest, near days with the history model,
    far days with a model trained without history features."""
    c, data, names, coefs = _daily_model(spark, data_dir, "revenue")
    last = c.master.groupBy("venue_id").agg(F.max("date").alias("_last"))
    near = last.select("venue_id", "_last", F.explode(F.sequence(F.lit(1), F.lit(near_days))).alias("_o"))
    far = last.select("venue_id", "_last", F.explode(F.array(*[F.lit(d) for d in far_days])).alias("_o"))
    req = near.unionByName(far).select("venue_id", F.date_add("_last", F.col("_o")).alias("date"), "_o")
    m_future, w_future = future_context(c, req.select("venue_id", "date"))
    ctx = features.revenue_features(m_future, w_future, c.raw.holidays, c.bookings_all, with_history=False)
    hist_at_last = c.master.select("venue_id", "date", "revenue").select(
        "venue_id", "date", *features.history_columns("revenue", ["venue_id"], "date", horizon=0))
    hist_at_last = hist_at_last.join(last, "venue_id").filter(F.col("date") == F.col("_last")).drop("date", "_last")
    short_rows = ctx.join(req.filter(F.col("_o") <= near_days).select("venue_id", "date"), ["venue_id", "date"]) \
        .join(hist_at_last, "venue_id", "left")
    short = models.linear_prediction(short_rows, coefs, "venue_id", names, lower=0.0).select(
        "venue_id", "date", F.lit("short").alias("mode"), F.lit(None).cast("double").alias("actual"), "prediction")
    ctx_names = features.CONTEXT_FEATURES
    long_coefs = _save_and_reload(spark, models.fit_ridge_by_group(
        data.filter(F.col("split") == "train"), "venue_id", ctx_names, "target", "date"), "revenue_long")
    far_rows = ctx.join(req.filter(F.col("_o") > near_days).select("venue_id", "date"), ["venue_id", "date"])
    long = models.linear_prediction(far_rows, long_coefs, "venue_id", ctx_names, lower=0.0).select(
        "venue_id", "date", F.lit("long").alias("mode"), F.lit(None).cast("double").alias("actual"), "prediction")
    wlast = Window.partitionBy("venue_id").orderBy(F.col("date").desc())
    known = data.withColumn("_r", F.row_number().over(wlast)).filter(F.col("_r") <= backtest_days)
    back = models.linear_prediction(known, coefs, "venue_id", names, lower=0.0).select(
        "venue_id", "date", F.lit("backtest").alias("mode"), F.col("target").alias("actual"), "prediction")
    out = back.unionByName(short).unionByName(long)
    src = w_future.select("venue_id", "date", "weather_source")
    return out.join(src, ["venue_id", "date"], "left").withColumn(
        "weather_source", F.coalesce("weather_source", F.lit("history")))


# What-if overrides: scenario name and the new value of each changed input.
SCENARIOS = {
    "heavy_rain": {"precipitation_mm": 10.0, "rain_mm": 10.0, "rainy": 1.0},
    "heat_wave": {"temperature_mean": 30.0, "temperature_max": 36.0, "temperature_min": 24.0, "hot": 1.0, "cold": 0.0},
    "big_event": {"has_event": 1.0, "event_intensity": 3.0},
}


def score_scenarios(spark: SparkSession, data_dir: str, scenarios=None) -> DataFrame:
    """Batch what-if scoring of each venue's test days under weather and event overrides."""
    scenarios = SCENARIOS if scenarios is None else scenarios
    _, data, names, coefs = _daily_model(spark, data_dir, "revenue")
    test = data.filter(F.col("split") == "test")
    j = models.linear_prediction(test, coefs, "venue_id", names, keep_model=True)
    outs = []
    for name, changes in scenarios.items():
        delta = F.lit(0.0)
        new = {k: F.lit(v) for k, v in changes.items()}
        if "temperature_max" in changes or "temperature_min" in changes:
            tmax = new.get("temperature_max", F.col("temperature_max"))
            tmin = new.get("temperature_min", F.col("temperature_min"))
            new["temp_range"] = tmax - tmin
        for k, v in new.items():
            if k in names:
                delta = delta + F.coalesce(models.perturbed_prediction(j, coefs, "venue_id", names, k, v), F.lit(0.0))
        outs.append(j.select("venue_id", "date", F.lit(name).alias("scenario"),
                             F.greatest(F.col("prediction"), F.lit(0.0)).alias("baseline"),
                             F.greatest(F.col("prediction") + delta, F.lit(0.0)).alias("prediction")))
    out = evaluation.union_all(outs)
    return out.withColumn("difference", F.col("prediction") - F.col("baseline"))


def article_period_rows(c: Context, p: DataFrame, ahead: int, mean_history: bool) -> DataFrame:
    """Feature rows of every article for the period ``ahead`` periods after each venue's last one.

    The next period uses the last observed target and the EWMA at that point;
    distant periods use the article mean for both, as their history is unknown.
    """
    keys = ["venue_id", "article_code"]
    last = c.periods.groupBy("venue_id").agg(F.max("period_index").alias("_li"), F.max("report_end").alias("_le"))
    target = last.select("venue_id", (F.col("_li") + ahead).alias("period_index"),
                         F.date_add("_le", 1 + 7 * (ahead - 1)).alias("report_start"),
                         F.date_add("_le", 7 * ahead).alias("report_end"))
    arts = p.select(*keys).distinct()
    hist = p.select(*keys, "period_index", "target")
    art_mean = hist.groupBy(*keys).agg(F.avg("target").alias("art_mean"))
    if mean_history:
        base = arts.join(art_mean, keys).withColumn("lag_1", F.col("art_mean")).withColumn("ewma", F.col("art_mean"))
        rows = base.join(target, "venue_id")
    else:
        ext = hist.unionByName(arts.join(target.select("venue_id", "period_index"), "venue_id").withColumn(
            "target", F.lit(None).cast("double")))
        w = Window.partitionBy(*keys).orderBy("period_index")
        ext = panel.with_ewma(ext.withColumn("lag_1", F.lag("target").over(w)), "target", "period_index", keys)
        rows = ext.join(target, ["venue_id", "period_index"]).join(art_mean, keys)
    return rows.join(period_context(c, target), ["venue_id", "report_start", "report_end"], "left")


def period_context(c: Context, periods: DataFrame) -> DataFrame:
    """Calendar and expected weather of report periods that lie ahead: the mean temperature and the sum of rain, as for past ones."""
    keys = ["venue_id", "report_start", "report_end"]
    days = calendar.period_days(periods.select(*keys).distinct())
    weather = days.join(expected_weather(c, days.select("venue_id", "date").distinct()), ["venue_id", "date"])
    weather = weather.groupBy(*keys).agg(F.avg("temperature_mean").alias("temperature_mean"), F.sum("precipitation_mm").alias("precipitation_mm"))
    context = calendar.period_calendar(periods, c.raw.holidays, c.raw.local_events).join(weather, keys, "left")
    return context.withColumn("max_intensity", F.coalesce("max_intensity", F.lit(0)))


def _article_model_all(spark: SparkSession, c: Context):
    p, names = article_table(c, holdout=0)
    coefs = _save_and_reload(spark, models.fit_ridge_by_group(p, "venue_id", names, "target", "period_index"),
                             "articles_all")
    return p, names, coefs


def top_forecast_articles(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """Top articles by predicted units per day, and per period, for each venue's next report period."""
    c = Context(spark, data_dir)
    p, names, coefs = _article_model_all(spark, c)
    pred = models.linear_prediction(article_period_rows(c, p, 1, False), coefs, "venue_id", names, lower=0.0)
    wr = Window.partitionBy("venue_id").orderBy(F.col("prediction").desc(), "article_code")
    days = (F.datediff("report_end", "report_start") + 1).cast("double")
    return pred.withColumn("rank", F.row_number().over(wr).cast("int")).filter(F.col("rank") <= top).select(
        "venue_id", F.col("report_start").alias("period_start"), F.col("report_end").alias("period_end"), "rank",
        "article_code", F.col("prediction").alias("units_per_day"), (F.col("prediction") * days).alias("units_period"))


def score_articles(spark: SparkSession, data_dir: str, distant: int = 8) -> DataFrame:
    """Units per day of every selected article for the next period and a distant one, flagging partial context."""
    c = Context(spark, data_dir)
    p, names, coefs = _article_model_all(spark, c)
    outs = []
    for mode, ahead, mean_hist in (("next", 1, False), ("distant", distant, True)):
        pred = models.linear_prediction(article_period_rows(c, p, ahead, mean_hist), coefs, "venue_id", names, lower=0.0)
        outs.append(pred.select("venue_id", "article_code", F.lit(mode).alias("mode"), F.col("report_start").alias("period_start"),
                                F.col("report_end").alias("period_end"), F.col("prediction").alias("units_per_day"),
                                F.lit(True).alias("partial_context")))
    return evaluation.union_all(outs)


def drop_one_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss of R-squared of the daily revenue OLS when each term is left out."""
    c = Context(spark, data_dir)
    rows = linear.drop_one_importance(_revenue_table(c), SUMMARY_FEATURES, "target")
    return spark.createDataFrame(rows, "term string, r2_full double, r2_without double, r2_loss double")


def model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of each venue's saved revenue model on the standardised scale, largest first."""
    _, _, names, coefs = _daily_model(spark, data_dir, "revenue")
    long = coefs.select("venue_id", "model", "alpha", F.posexplode("coefs").alias("i", "coef"))
    feats = F.array(*[F.lit(n) for n in names])
    w = Window.partitionBy("venue_id").orderBy(F.abs("coef").desc(), "i")
    return long.select("venue_id", "model", "alpha", F.element_at(feats, F.col("i") + 1).alias("feature"), "coef",
                       F.row_number().over(w).cast("int").alias("rank"))


def forecast_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-day error of the per-venue ridge, pooled random forest and gradient-boosted trees, and the
    naive baselines, ranked by MAE (all models chosen without looking at the test days)."""
    from pyspark.ml.feature import Imputer, VectorAssembler
    from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
    c, data, names, coefs = _daily_model(spark, data_dir, "revenue")
    test = data.filter(F.col("split") == "test")
    ridge = models.linear_prediction(test, coefs, "venue_id", names, lower=0.0).select(
        "venue_id", "date", F.lit("ridge").alias("model"), F.col("target").alias("actual"), "prediction")
    filled = data.select("venue_id", "date", "split", "target", *[F.col(n).cast("double").alias(n) for n in names])
    imp = Imputer(inputCols=names, outputCols=[f"{n}_f" for n in names], strategy="median").fit(
        filled.filter(F.col("split") == "train"))
    vec = VectorAssembler(inputCols=[f"{n}_f" for n in names] + ["venue_f"], outputCol="features")
    prepared = vec.transform(imp.transform(filled).withColumn("venue_f", F.col("venue_id").cast("double"))).cache()
    train = prepared.filter(F.col("split") == "train")
    tests = prepared.filter(F.col("split") == "test")
    outs = [ridge]
    for label, est in [("random_forest", RandomForestRegressor(labelCol="target", numTrees=50, maxDepth=6, seed=7)),
                       ("boosted_trees", GBTRegressor(labelCol="target", maxIter=40, maxDepth=4, stepSize=0.1, seed=7))]:
        m = est.fit(train)
        scored = m.transform(tests).select("venue_id", "date", F.lit(label).alias("model"),
                                           F.col("target").alias("actual"), F.greatest("prediction", F.lit(0.0)).alias("prediction"))
        outs.append(_save_and_reload(spark, scored, f"leaderboard_{label}"))
    prepared.unpersist()
    outs.append(evaluation.daily_baselines(c.master, evaluation.temporal_holdout(c.master)))
    metrics = evaluation.regression_metrics(evaluation.union_all(outs))
    w = Window.orderBy("mae", "model")
    return metrics.withColumn("position", F.row_number().over(w).cast("int"))


def poisson_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poisson GLM dish-demand forecasts of each fold's observed validation cells, trained on earlier periods."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GeneralizedLinearRegression
    c = Context(spark, data_dir)
    sparse = panel.panel_sparse(c.sales, c.periods)
    feats = ["lag_1", "mean_4", "mean_8", "expanding_mean", "prior_obs"]
    rows = evaluation.fold_history(sparse, panel.expanding_folds(c.periods)).select(
        "venue_id", "fold", "role", "article_code", "period_index", "units",
        *[F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in feats])
    # Written first: each task of a fit reports on every step behind its rows, and a fit has many tasks.
    rows = _save_and_reload(spark, rows.withColumn("units", F.greatest("units", F.lit(0.0))), "poisson_rows")
    rows = VectorAssembler(inputCols=feats, outputCol="features").transform(rows).cache()
    n_folds = [r[0] for r in rows.select("fold").distinct().collect()]
    folder = run_dir(spark, "poisson_demand")
    outs = []
    for f in sorted(n_folds):
        part = rows.filter(F.col("fold") == f)
        m = GeneralizedLinearRegression(family="poisson", link="log", labelCol="units", maxIter=50, regParam=1e-4).fit(
            part.filter(F.col("role") == "train"))
        pred = m.transform(part.filter(F.col("role") == "valid")).select(
            "venue_id", F.col("fold").cast("int").alias("fold"), "article_code", "period_index", F.lit("poisson_glm").alias("model"),
            F.col("units").alias("y_true"), F.greatest("prediction", F.lit(0.0)).alias("y_pred"))
        pred.write.mode("overwrite").parquet(f"{folder}/fold={f}")
        outs.append(spark.read.parquet(f"{folder}/fold={f}").select(*pred.columns))
    rows.unpersist()
    if not outs:
        return spark.createDataFrame([], "venue_id bigint, fold int, article_code bigint, period_index int, model string, "
                                         "y_true double, y_pred double")
    return evaluation.union_all(outs)


def resolve_weather(spark: SparkSession, data_dir: str, horizon_days: int = 14, overrides: DataFrame | None = None,
                    forecast: DataFrame | None = None) -> DataFrame:
    """Weather of requested dates (each venue's last 7 weather days and the next ``horizon_days``): history,
    else a complete override, else a forecast table, else climatology; the source is recorded."""
    c = Context(spark, data_dir)
    fields = ["temperature_mean", "temperature_max", "temperature_min", "precipitation_mm", "rain_mm",
              "wind_speed_max", "sunshine_h"]
    last = c.weather.groupBy("venue_id").agg(F.max("date").alias("_last"))
    req = last.select("venue_id", F.explode(F.sequence(F.date_sub("_last", 6), F.date_add("_last", horizon_days))).alias("date"))
    hist = c.weather.select("venue_id", "date", F.struct(*fields).alias("_h"))
    clim = calendar.climatology(c.weather, req).select("venue_id", "date", F.struct(*fields).alias("_c"))
    j = req.join(hist, ["venue_id", "date"], "left").join(clim, ["venue_id", "date"], "left")
    src = F.when(F.col("_h").isNotNull(), "history")
    val = F.when(F.col("_h").isNotNull(), F.col("_h"))
    for name, table in (("override", overrides), ("forecast", forecast)):
        if table is not None:
            complete = F.lit(True)
            for f in fields:
                complete = complete & F.col(f).isNotNull()
            t = table.filter(complete).select("venue_id", "date", F.struct(*fields).alias(f"_{name}"))
            j = j.join(t, ["venue_id", "date"], "left")
            src = src.when(F.col(f"_{name}").isNotNull(), name)
            val = val.when(F.col(f"_{name}").isNotNull(), F.col(f"_{name}"))
    src = src.when(F.col("_c").isNotNull(), "climatology")
    val = val.otherwise(F.col("_c"))
    out = j.select("venue_id", "date", val.alias("_w"), src.alias("weather_source"))
    return out.select("venue_id", "date", *[F.col(f"_w.{f}").alias(f) for f in fields], "weather_source")


def noshow_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model inputs of every resolved, non-walk-in booking with its label."""
    c = Context(spark, data_dir)
    feats = classifier.noshow_features(c.bookings, c.raw.holidays, c.weather)
    rows = feats.filter(F.col("status_group").isin("completada", "no_show"))
    rows = rows.join(c.bookings.filter(~F.col("is_walk_in")).select("booking_id"), "booking_id", "left_semi")
    return rows.select("booking_id", "venue_id", "date", *classifier.CATEGORICAL, *classifier.NUMERIC,
                       (F.col("status_group") == "no_show").cast("int").alias("label"))


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse model matrix of the daily gold table: weather and bookings, dummies of holiday and event class,
    and a weather-by-weekend interaction."""
    c = Context(spark, data_dir)
    m = c.master.withColumn("event_class", F.col("event_intensity").cast("string")).withColumn(
        "weekend", F.col("is_weekend").cast("double"))
    x = models.design_matrix(m, ["temperature_mean", "precipitation_mm", "sunshine_h", "n_completed", "weekend"],
                             ["event_class", "holiday_name"], [("precipitation_mm", "weekend")],
                             keys=["venue_id", "date"])
    return x


def noshow_term_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss of pseudo R-squared of the logistic no-show model without each booking attribute."""
    c = Context(spark, data_dir)
    rows = c.bookings.filter(F.col("status_group").isin("completada", "no_show") & ~F.col("is_walk_in") & F.col("lead_hours").isNotNull())
    rows = rows.withColumn("lead_days", F.greatest("lead_hours", F.lit(0.0)) / 24).withColumn("label", F.col("status_group") == "no_show")
    found = linear.logistic_term_importance(rows, ["people", "lead_days"], ["shift", "origin", "zone"], "label")
    return spark.createDataFrame(found, "term string, r2_full double, r2_without double, loss double")


#: Sizes tried for each family of daily models; the ridge chooses its penalty itself.
FAMILIES = {"random_forest": ({"maxDepth": 4}, {"maxDepth": 7}), "gradient_boosting": ({"maxIter": 10}, {"maxIter": 25})}
#: Fits that run side by side: each is a series of short jobs that leaves most of a cluster idle.
AT_ONCE = 8


def _trees(family: str, size: dict):
    from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
    if family == "random_forest":
        return RandomForestRegressor(labelCol="target", featuresCol="features", numTrees=30, seed=7, **size)
    return GBTRegressor(labelCol="target", featuresCol="features", maxDepth=3, stepSize=0.2, seed=7, **size)


def choose_daily_model(spark: SparkSession, data_dir: str, n_folds: int = 5) -> DataFrame:
    """Error of each model family for revenue and average ticket on time-ordered folds of the training days.

    Each family is tuned on the same folds. The one with the smallest error is fitted
    again on all training days and saved, by target, with the layer tables. Trees see
    a venue by the mean of its earlier days, not by its number.
    """
    c, folder = Context(spark, data_dir), layer_dir(spark, data_dir)
    save_days(c)
    found = []
    split = evaluation.temporal_holdout(c.master).filter("split = 'train'").select("venue_id", "date")
    for target, build in (("revenue", features.revenue_features), ("avg_ticket", features.ticket_features)):
        rows = build(c.master, c.weather, c.raw.holidays, c.bookings_all).join(split, ["venue_id", "date"])
        names = [n for n in rows.columns if n not in ("venue_id", "date", "target")] + ["venue_level"]
        level = F.avg("target").over(Window.partitionBy("venue_id").orderBy("date").rowsBetween(Window.unboundedPreceding, -1))
        rows = write_table(spark, rows.withColumn("target", F.col("target").cast("double")).withColumn("venue_level", level), f"{target}_training", folder)
        scores = _fold_errors(spark, rows, names, n_folds)
        if not scores:
            continue
        baseline = scores.pop(("baseline", 0))
        mean = {key: sum(errors) / len(errors) for key, errors in scores.items()}
        best = {family: min((m, size) for (f, size), m in mean.items() if f == family)[1] for family in {f for f, _ in scores}}
        chosen = min((mean[family, size], family) for family, size in best.items())[1]
        _save_family(spark, rows, names, chosen, best[chosen], f"{folder}/{target}_family")
        for family, size in sorted(best.items()):
            errors = scores[family, size]
            spread = (sum((e - mean[family, size]) ** 2 for e in errors) / (len(errors) - 1)) ** 0.5
            found.append((target, family, mean[family, size], spread, sum(baseline) / len(baseline), family == chosen))
    return spark.createDataFrame(found, "target string, family string, mean_mae double, std_mae double, baseline_mae double, chosen boolean")


def _assembled(rows: DataFrame, names: list[str], train: DataFrame) -> DataFrame:
    """Rows with a feature vector; missing inputs take the training median, or 0 without any."""
    from pyspark.ml.feature import VectorAssembler
    medians = train.select(*(F.percentile_approx(F.col(n).cast("double"), 0.5, 1000).alias(n) for n in names)).first()
    filled = rows.select("venue_id", "date", "target", *(F.coalesce(F.col(n).cast("double"), F.lit(medians[n] or 0.0)).alias(n) for n in names))
    return VectorAssembler(inputCols=names, outputCol="features").transform(filled).select("venue_id", "date", "target", "features")


def _fold_errors(spark: SparkSession, rows: DataFrame, names: list[str], n_folds: int) -> dict[tuple[str, int], list[float]]:
    """Mean absolute error by fold of each (family, size) and of the venue's mean; empty with too few dates."""
    dates = [r[0] for r in rows.select("date").distinct().orderBy("date").collect()]  # the calendar's days, whatever the number of venues
    size = len(dates) // (n_folds + 1)
    if not size:
        return {}
    error = lambda out: out.agg(F.avg(F.abs(F.col("prediction") - F.col("target")))).first()[0]

    def fold_errors(fold: int) -> dict[tuple[str, int], float]:
        begin = len(dates) - (n_folds - fold) * size
        train, valid = rows.filter(F.col("date") < dates[begin]), rows.filter(F.col("date").between(dates[begin], dates[begin + size - 1]))
        overall = train.agg(F.avg("target")).first()[0]
        means = train.groupBy("venue_id").agg(F.avg("target").alias("mean"))
        guess = valid.join(means, "venue_id", "left").withColumn("prediction", F.coalesce("mean", F.lit(overall)))
        ridge = models.linear_prediction(valid, models.fit_ridge_by_group(train, "venue_id", names, "target", "date"), "venue_id", names, lower=0.0)
        ridge = guess.withColumnRenamed("prediction", "guess").join(ridge.select("venue_id", "date", "prediction"), ["venue_id", "date"], "left")
        found = {("baseline", 0): error(guess), ("ridge", 0): error(ridge.withColumn("prediction", F.coalesce("prediction", "guess")))}
        known, asked = (_assembled(part, names, train).cache() for part in (train, valid))
        for family, sizes in FAMILIES.items():
            found |= {(family, i): error(_trees(family, own).fit(known).transform(asked)) for i, own in enumerate(sizes)}
        known.unpersist()
        asked.unpersist()
        return found

    with ThreadPoolExecutor(AT_ONCE) as pool:
        folds = list(pool.map(inheritable_thread_target(spark)(fold_errors), range(n_folds)))
    return {key: [found[key] for found in folds] for key in folds[0]}


def _save_family(spark: SparkSession, rows: DataFrame, names: list[str], family: str, size: int, path: str) -> None:
    """Fit the chosen family on all rows and save it; the table beside it tells the family, its inputs and where it lies."""
    place = run_dir(spark, "models/daily")
    if family == "ridge":
        models.fit_ridge_by_group(rows, "venue_id", names, "target", "date").write.parquet(place)
    else:
        _trees(family, FAMILIES[family][size]).fit(_assembled(rows, names, rows)).save(place)
    write_table(spark, spark.createDataFrame([(family, names, place)], "family string, inputs array<string>, path string"), path.rsplit("/", 1)[1], path.rsplit("/", 1)[0])
