"""Time-ordered splits, naive baselines, backtests and their error metrics.

Every split is by time within a venue, and every forecast uses only rows
before its origin. Metrics are plain aggregates over prediction tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.stats import weekday0
from .panel import panel_history


def temporal_holdout(master: DataFrame, train_share: float = 0.8) -> DataFrame:
    """First int(share * n) open days of each venue train, the rest test."""
    w = Window.partitionBy("venue_id").orderBy("date")
    n = F.count("*").over(Window.partitionBy("venue_id"))
    d = master.select("venue_id", "date", (F.row_number().over(w) - 1).cast("int").alias("row_no"), n.alias("_n"))
    split = F.when(F.col("row_no") < F.floor(F.col("_n") * train_share), "train").otherwise("test")
    return d.select("venue_id", "date", "row_no", split.alias("split"))


def daily_baselines(master: DataFrame, split: DataFrame, target: str = "revenue") -> DataFrame:
    """Naive forecasts of the test days: previous open day, same date a week before, weekday and overall means."""
    m = master.select("venue_id", "date", F.col(target).cast("double").alias("y")).join(split, ["venue_id", "date"])
    w = Window.partitionBy("venue_id").orderBy("date")
    m = m.withColumn("previous_day", F.lag("y").over(w)).withColumn("_wd", weekday0(F.col("date")))
    week = m.select("venue_id", F.date_add("date", 7).alias("date"), F.col("y").alias("same_day_last_week"))
    tr = m.filter(F.col("split") == "train")
    wd_mean = tr.groupBy("venue_id", "_wd").agg(F.avg("y").alias("weekday_mean"))
    all_mean = tr.groupBy("venue_id").agg(F.avg("y").alias("train_mean"))
    t = m.filter(F.col("split") == "test").join(week, ["venue_id", "date"], "left") \
        .join(wd_mean, ["venue_id", "_wd"], "left").join(all_mean, "venue_id", "left")
    models = ["previous_day", "same_day_last_week", "weekday_mean", "train_mean"]
    long = t.select("venue_id", "date", F.col("y").alias("actual"), F.explode(F.array(*[
        F.struct(F.lit(mo).alias("model"), F.col(mo).alias("prediction")) for mo in models])).alias("k"))
    return long.select("venue_id", "date", "k.model", "actual", "k.prediction").filter(F.col("prediction").isNotNull())


def regression_metrics(preds: DataFrame, by=("model",)) -> DataFrame:
    """Pooled error metrics per model; e = prediction - actual."""
    e = F.col("prediction") - F.col("actual")
    y = F.col("actual")
    p = F.col("prediction")
    g = preds.groupBy(*by).agg(
        F.count("*").alias("n"), F.avg(F.abs(e)).alias("mae"), F.avg(e * e).alias("mse"),
        (100 * F.avg(F.when(y != 0, F.abs(e) / F.abs(y)))).alias("mape"),
        F.avg(F.when((F.abs(y) + F.abs(p)) != 0, 200 * F.abs(e) / (F.abs(y) + F.abs(p)))).alias("smape"),
        F.sum(e * e).alias("_sse"), (F.var_pop(y) * F.count("*")).alias("_sst"),
        F.median(F.abs(e)).alias("median_ae"), F.var_pop(e).alias("_ve"), F.var_pop(y).alias("_vy"),
        F.max(F.abs(e)).alias("max_error"))
    return g.select(*by, "n", "mae", "mse", F.sqrt("mse").alias("rmse"), "mape", "smape",
                    F.when(F.col("_sst") > 0, 1 - F.col("_sse") / F.col("_sst")).alias("r2"), "median_ae",
                    F.when(F.col("_vy") > 0, 1 - F.col("_ve") / F.col("_vy")).alias("explained_variance"), "max_error")


def shuffled_input_loss(scored: DataFrame, names: list[str], repeats: int) -> DataFrame:
    """Mean and spread of the absolute error added when an input of a linear model is shuffled within a venue.

    ``scored`` has the inputs ``names`` and the model (``coefs``, ``medians``, ``scales``) of each row. Only its own rows
    are shuffled between tasks: a venue's days, which the calendar bounds, come together, and the permutations are made there.
    """
    x = [F.coalesce(F.col(n).cast("double"), F.element_at("medians", i + 1)) * F.element_at("coefs", i + 1) / F.element_at("scales", i + 1)
         for i, n in enumerate(names)]
    venues = scored.groupBy("venue_id").agg(F.sort_array(F.collect_list(F.struct(
        "date", F.col("target").cast("double").alias("target"), "prediction", F.array(*x).alias("x")))).alias("days"))
    one = venues.select("days", F.posexplode(F.array(*map(F.lit, names))).alias("i", "feature"))
    one = one.select("feature", F.transform("days", lambda d: F.struct(
        d["date"].alias("date"), d["target"].alias("target"), d["prediction"].alias("prediction"), F.get(d["x"], F.col("i")).alias("x"))).alias("days"))
    one = one.select("*", F.explode(F.sequence(F.lit(1), F.lit(repeats))).alias("rep"))
    order = F.transform("days", lambda d: F.struct(F.xxhash64("feature", "rep", d["date"]).alias("at"), d["x"].alias("x")))
    rows = one.select("feature", "rep", F.inline(F.arrays_zip("days", F.array_sort(order).alias("given"))))
    error = F.col("days.prediction") - F.col("days.target")
    loss = rows.groupBy("feature", "rep").agg(
        (F.avg(F.abs(error + F.col("given.x") - F.col("days.x"))) - F.avg(F.abs(error))).alias("loss"))
    return loss.groupBy("feature").agg(F.avg("loss").alias("mean_loss"), F.stddev_samp("loss").alias("std_loss"), F.count("*").alias("repeats"))


def dish_demand_backtest(sparse: DataFrame, folds: DataFrame) -> DataFrame:
    """Four naive demand forecasts of each fold's observed validation cells, made at the fold origin.

    lag_1 is the last training period's units, rolling_4 the mean of observed
    units in the last four training periods, expanding_mean the mean of all
    earlier observed units and ewma the lagged EWMA at the origin. A missing
    forecast takes the fold's training median; forecasts are clipped at 0.
    """
    obs = sparse.filter("target_observed").select("venue_id", "article_code", "period_index", "units")
    origin = folds.filter(F.col("role") == "valid").groupBy("venue_id", "fold").agg(
        F.min("period_index").alias("_s"), F.max("period_index").alias("_e"))
    hist = obs.join(origin, "venue_id").filter(F.col("period_index") < F.col("_s"))
    age = (F.col("_s") - 1 - F.col("period_index")).cast("double")
    wt = F.pow(F.lit(0.5), age)
    stats = hist.groupBy("venue_id", "fold", "article_code").agg(
        F.max(F.when(F.col("period_index") == F.col("_s") - 1, F.col("units"))).alias("lag_1"),
        F.avg(F.when(F.col("period_index") >= F.col("_s") - 4, F.col("units"))).alias("rolling_4"),
        F.avg("units").alias("expanding_mean"),
        (F.sum(wt * F.col("units")) / F.sum(wt)).alias("ewma"))
    med = hist.groupBy("venue_id", "fold").agg(F.median("units").alias("_med"))
    val = obs.join(origin, "venue_id").filter(F.col("period_index").between(F.col("_s"), F.col("_e")))
    j = val.join(stats, ["venue_id", "fold", "article_code"], "left").join(med, ["venue_id", "fold"], "left")
    models = ["lag_1", "rolling_4", "expanding_mean", "ewma"]
    long = j.select("venue_id", "fold", "article_code", "period_index", F.col("units").alias("y_true"), "_med",
                    F.explode(F.array(*[F.struct(F.lit(m).alias("model"), F.col(m).alias("f")) for m in models])).alias("k"))
    pred = F.greatest(F.coalesce(F.col("k.f"), F.col("_med"), F.lit(0.0)), F.lit(0.0))
    return long.select("venue_id", F.col("fold").cast("int").alias("fold"), "article_code", "period_index",
                       F.col("k.model").alias("model"), "y_true", pred.alias("y_pred"))


def fold_history(sparse: DataFrame, folds: DataFrame) -> DataFrame:
    """History features of each fold's observed cells; those of validation cells end at the fold origin.

    A forecast made at the origin can't see units of the validation block, so
    all its periods share the features of its first one.
    """
    keys = ["venue_id", "fold", "article_code"]
    train = panel_history(sparse).join(folds.filter(F.col("role") == "train"), ["venue_id", "period_index"])
    obs = sparse.filter("target_observed").select("venue_id", "article_code", "period_index", "units")
    valid = obs.join(folds.filter(F.col("role") == "valid"), ["venue_id", "period_index"])
    origin = folds.filter(F.col("role") == "valid").groupBy("venue_id", "fold").agg(F.min("period_index").alias("_s"))
    age = F.col("_s") - F.col("period_index")
    known = obs.join(origin, "venue_id").filter(age > 0).groupBy(*keys).agg(
        F.max(F.when(age == 1, F.col("units"))).alias("lag_1"), F.avg(F.when(age <= 4, F.col("units"))).alias("mean_4"),
        F.avg(F.when(age <= 8, F.col("units"))).alias("mean_8"), F.avg("units").alias("expanding_mean"),
        F.count("units").alias("prior_obs"))
    valid = valid.join(known, keys, "left")
    return train.select(*valid.columns).unionByName(valid)


def demand_metrics(preds: DataFrame, k_max: int = 20) -> DataFrame:
    """Pooled WAPE, bias, MAE, RMSE and mean top-k overlap per period for each model."""
    e = F.col("y_pred") - F.col("y_true")
    base = preds.groupBy("model").agg(
        F.count("*").alias("n"), F.sum(F.abs(e)).alias("_ae"), F.sum(F.abs("y_true")).alias("_ay"),
        F.sum(e).alias("_e"), F.sum("y_true").alias("_y"), F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"))
    grp = ["model", "venue_id", "fold", "period_index"]
    part = Window.partitionBy(*grp)
    ry = F.row_number().over(part.orderBy(F.col("y_true").desc(), "article_code"))
    rp = F.row_number().over(part.orderBy(F.col("y_pred").desc(), "article_code"))
    r = preds.select(*grp, ry.alias("_ry"), rp.alias("_rp"), F.count("*").over(part).alias("_n"))
    r = r.withColumn("_k", F.least(F.col("_n"), F.lit(k_max)))
    ov = r.groupBy(*grp).agg(
        (F.count_if((F.col("_ry") <= F.col("_k")) & (F.col("_rp") <= F.col("_k"))) / F.first("_k")).alias("_ov"))
    ov = ov.groupBy("model").agg(F.avg("_ov").alias("topk_overlap"))
    out = base.join(ov, "model", "left")
    return out.select("model", "n", F.when(F.col("_ay") != 0, F.col("_ae") / F.col("_ay")).alias("wape"),
                      F.when(F.col("_y") != 0, F.col("_e") / F.col("_y")).alias("bias"), "mae", "rmse", "topk_overlap")


def error_breakdown(preds: DataFrame) -> DataFrame:
    """Backtest errors per model and article, with shares within unit and percent bands."""
    e = F.abs(F.col("y_pred") - F.col("y_true"))
    den = F.abs("y_true") + F.abs("y_pred")
    y = F.col("y_true")

    def within_pct(p):
        return F.avg(F.when((y != 0) & (e <= p / 100.0 * F.abs(y)), 1.0).otherwise(0.0))

    g = preds.groupBy("model", "venue_id", "article_code").agg(
        F.count("*").alias("n"), F.avg(e).alias("mae"), F.avg("y_true").alias("_my"),
        F.avg(F.when(den != 0, 200 * e / den).otherwise(0.0)).alias("smape"),
        *[F.avg((e <= k).cast("double")).alias(f"within_{k}") for k in (1, 2, 3)],
        *[within_pct(p).alias(f"within_{p}pct") for p in (15, 25, 40)])
    return g.select("model", "venue_id", "article_code", "n", "mae",
                    F.when(F.col("_my") != 0, F.col("mae") / F.col("_my")).alias("nmae"), "smape",
                    "within_1", "within_2", "within_3", "within_15pct", "within_25pct", "within_40pct")


def error_concentration(preds: DataFrame, tops=(5, 10, 20)) -> DataFrame:
    """Share of each model's absolute error in its worst articles."""
    a = preds.groupBy("model", "venue_id", "article_code").agg(F.sum(F.abs(F.col("y_pred") - F.col("y_true"))).alias("err"))
    w = Window.partitionBy("model").orderBy(F.col("err").desc(), "venue_id", "article_code")
    # The limit lets every task drop all but its own worst articles before they are sorted together.
    worst = a.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= max(tops))
    g = a.groupBy("model").agg(F.sum("err").alias("_t")).join(worst.groupBy("model").agg(*[F.sum(F.when(F.col("_r") <= n, F.col("err"))).alias(f"_{n}") for n in tops]), "model")
    long = g.select("model", "_t", F.explode(F.array(*[F.struct(F.lit(n).alias("top_n"), F.col(f"_{n}").alias("e"))
                                                      for n in tops])).alias("k"))
    return long.select("model", F.col("k.top_n").cast("int").alias("top_n"),
                       F.when(F.col("_t") != 0, F.coalesce(F.col("k.e"), F.lit(0.0)) / F.col("_t")).alias("share"))


def model_leaderboard(metrics: DataFrame, baseline: str = "lag_1") -> DataFrame:
    """Rank models by the sum of their min-ranks on MAE, RMSE and WAPE, with gain over a baseline."""
    w = Window.partitionBy()
    m = metrics.select("model", "mae", "rmse", "wape",
                       F.rank().over(w.orderBy("mae")).cast("int").alias("rank_mae"),
                       F.rank().over(w.orderBy("rmse")).cast("int").alias("rank_rmse"),
                       F.rank().over(w.orderBy(F.col("wape").asc_nulls_last())).cast("int").alias("rank_wape"))
    m = m.withColumn("score", (F.col("rank_mae") + F.col("rank_rmse") + F.col("rank_wape")).cast("int"))
    base = F.max(F.when(F.col("model") == baseline, F.col("mae"))).over(w)
    m = m.withColumn("gain_vs_lag1", F.when(base != 0, 1 - F.col("mae") / base))
    m = m.withColumn("position", F.row_number().over(w.orderBy("score", "mae", "model")).cast("int"))
    g = F.col("gain_vs_lag1")
    grade = F.when(g >= 0.3, "strong").when(g >= 0.2, "good").when(g >= 0.1, "fair").otherwise("weak")
    return m.select("model", "rank_mae", "rank_rmse", "rank_wape", "score", "position", "gain_vs_lag1", grade.alias("grade"))


def noshow_split(universe: DataFrame, quantile: float = 0.8) -> DataFrame:
    """Universe rows with ``split``: train when the reservation date is before the date quantile."""
    day = F.datediff("reservation_date", F.lit("1970-01-01")).cast("double")
    q = universe.agg(F.percentile(day, quantile)).first()[0]
    return universe.withColumn("split", F.when(day < F.lit(q), "train").otherwise("test"))


def classifier_baselines(split: DataFrame) -> DataFrame:
    """Base rate, never-positive and channel-rate scores of the test bookings."""
    tr = split.filter(F.col("split") == "train")
    base = tr.agg(F.avg("label")).first()[0] or 0.0
    chan = tr.filter(F.col("origin").isNotNull()).groupBy("origin").agg(F.avg("label").alias("_cr"))
    te = split.filter(F.col("split") == "test").join(F.broadcast(chan), "origin", "left")
    long = te.select("booking_id", "label", F.explode(F.array(
        F.struct(F.lit("base_rate").alias("model"), F.lit(float(base)).alias("score")),
        F.struct(F.lit("never").alias("model"), F.lit(0.0).alias("score")),
        F.struct(F.lit("channel_rate").alias("model"), F.coalesce("_cr", F.lit(float(base))).alias("score")))).alias("k"))
    return long.select("booking_id", "k.model", F.col("label").cast("int").alias("label"), F.col("k.score").cast("double").alias("score"))


def score_counts(scores: DataFrame, by: list[str], ranges: int = 200) -> DataFrame:
    """Positives and negatives at or above each distinct score, per group; ``_p`` and ``_n`` are those at the score itself.

    Sums run inside ranges of scores and are offset by the sums of all higher ranges, so no task sorts a whole group.
    """
    g = scores.groupBy(*by, "score").agg(F.sum("label").alias("_p"), F.sum(1 - F.col("label")).alias("_n"))
    edges = g.agg(F.percentile_approx("score", [i / ranges for i in range(1, ranges)], 10000)).first()[0] or []
    higher = F.size(F.filter(F.array(*map(F.lit, sorted(set(edges)))).cast("array<double>"), lambda e: e > F.col("score")))
    g = g.withColumn("_b", F.when(F.col("score").isNull(), ranges).otherwise(higher))
    part = Window.partitionBy(*by)
    before = part.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per = g.groupBy(*by, "_b").agg(F.sum("_p").alias("_bp"), F.sum("_n").alias("_bn")).select(
        *by, "_b", F.coalesce(F.sum("_bp").over(before), F.lit(0)).alias("_op"), F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_on"),
        F.sum("_bp").over(part).alias("P"), F.sum("_bn").over(part).alias("N"))
    w = Window.partitionBy(*by, "_b").orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, 0)
    return g.join(F.broadcast(per), [*by, "_b"]).select(
        *by, "score", "_p", "_n", (F.col("_op") + F.sum("_p").over(w)).alias("tp"), (F.col("_on") + F.sum("_n").over(w)).alias("fp"), "P", "N")


def roc_and_cutoff(scores: DataFrame, cutoff: float = 0.5) -> DataFrame:
    """ROC points of a score, trapezoid AUC, and confusion statistics at a cut-off (score > cut-off)."""
    c = score_counts(scores, [])
    pts = c.select(F.col("score").alias("threshold"), F.try_divide(F.col("tp"), F.col("P")).alias("tpr"),
                   F.try_divide(F.col("fp"), F.col("N")).alias("fpr"))
    start = scores.sparkSession.createDataFrame([(None, 0.0, 0.0)], "threshold double, tpr double, fpr double")
    allp = start.unionByName(pts)
    # The point before is that without the positives and negatives at the score itself.
    area = F.try_divide(F.col("_n"), F.col("N")) * F.try_divide(2 * F.col("tp") - F.col("_p"), F.col("P")) / 2
    auc = c.agg(F.sum(area).alias("auc"))
    pos = F.col("score") > cutoff
    y = F.col("label") == 1
    cm = scores.agg(F.count_if(pos & y).alias("tp"), F.count_if(pos & ~y).alias("fp"),
                    F.count_if(~pos & ~y).alias("tn"), F.count_if(~pos & y).alias("fn"))
    nd = F.lit(None).cast("double")
    pts_rows = allp.select(F.lit("point").alias("kind"), "threshold", "tpr", "fpr", nd.alias("auc"), nd.alias("accuracy"),
                           nd.alias("sensitivity"), nd.alias("specificity"), nd.alias("ppv"), nd.alias("npv"))
    a = auc.first()["auc"]
    r = cm.first()
    tp, fp, tn, fn = r["tp"], r["fp"], r["tn"], r["fn"]

    def div(x, y_):
        return float(x) / y_ if y_ else None

    summary = scores.sparkSession.createDataFrame(
        [("summary", None, None, None, a, div(tp + tn, tp + tn + fp + fn), div(tp, tp + fn), div(tn, tn + fp),
          div(tp, tp + fp), div(tn, tn + fn))],
        "kind string, threshold double, tpr double, fpr double, auc double, accuracy double, sensitivity double, "
        "specificity double, ppv double, npv double")
    return pts_rows.unionByName(summary)


def pr_curve_threshold(scores: DataFrame) -> DataFrame:
    """Step-wise average precision and the best-F1 threshold (score >= threshold) per model."""
    c = score_counts(scores, ["model"])
    c = c.select("*", F.try_divide(F.col("tp"), F.col("P")).alias("recall"),
                 F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"))
    c = c.withColumn("f1", F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
    ap = c.groupBy("model").agg(F.sum(F.try_divide(F.col("_p"), F.col("P")) * F.col("precision")).alias("average_precision"))
    best = c.groupBy("model").agg(F.max(F.struct(F.coalesce("f1", F.lit(-1.0)).alias("f"), F.col("score").alias("t"),
                                                 "recall", "precision", "f1")).alias("_b"))
    return ap.join(best, "model").select("model", "average_precision", F.col("_b.t").alias("threshold"),
                                         F.col("_b.recall").alias("recall"), F.col("_b.precision").alias("precision"),
                                         F.col("_b.f1").alias("f1"))


def top_risk_segment(scores: DataFrame, bookings: DataFrame, n: int = 20) -> DataFrame:
    """Profile of the ``n`` riskiest bookings: precision, origin mix, lead time and distinct scores."""
    top = scores.orderBy(F.col("score").desc(), F.col("booking_id")).limit(n)
    j = top.join(bookings.select("booking_id", "origin", "lead_hours"), "booking_id", "left")
    shared = j.agg((F.sum("label") / F.lit(n)).alias("precision"), F.avg("lead_hours").alias("mean_lead_hours"),
                   F.count_distinct("score").alias("distinct_scores")).first()
    g = j.groupBy("origin").agg(F.count("*").alias("n"), F.sum("label").cast("bigint").alias("positives"))
    return g.select("origin", "n", "positives", F.lit(shared["precision"]).cast("double").alias("precision"),
                    F.lit(shared["mean_lead_hours"]).cast("double").alias("mean_lead_hours"),
                    F.lit(shared["distinct_scores"]).cast("bigint").alias("distinct_scores"))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
