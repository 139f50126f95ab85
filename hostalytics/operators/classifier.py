"""No-show classifier: a persisted MLlib pipeline with class weights and an out-of-fold threshold.

Preprocessing (category indexing, one-hot encoding, median imputation and
scaling) is part of the pipeline, so the saved model carries it and scores
new bookings the same way.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.stats import weekday0
from .calendar import holiday_dates
from .evaluation import score_counts

CATEGORICAL = ["shift", "origin", "zone"]
NUMERIC = ["people", "log_lead", "weekday", "hour", "is_holiday", "temperature", "rain", "same_slot"]


def noshow_features(bookings: DataFrame, holidays: DataFrame, weather: DataFrame) -> DataFrame:
    """Booking attributes, calendar, weather and slot load of each booking."""
    d = F.to_date("service_ts")
    slot = Window.partitionBy("venue_id", d, "shift")
    b = bookings.select(
        "booking_id", "venue_id", "service_ts", "shift", "origin", "zone", "lead_hours", "status_group", "is_walk_in", "reservation_date",
        d.alias("date"), F.col("people").cast("double").alias("people"),
        F.log1p(F.greatest(F.col("lead_hours"), F.lit(0.0))).alias("log_lead"),
        weekday0(d).cast("double").alias("weekday"),
        (F.hour("service_ts") + F.minute("service_ts") / 60.0).alias("hour"),
        (F.count("*").over(slot) - 1).cast("double").alias("same_slot"))
    h = F.broadcast(holiday_dates(holidays).withColumn("is_holiday", F.lit(1.0)))
    w = weather.select("venue_id", "date", F.col("temperature_mean").alias("temperature"),
                       F.col("precipitation_mm").alias("rain"))
    out = b.join(h, "date", "left").join(w, ["venue_id", "date"], "left")
    return out.withColumn("is_holiday", F.coalesce("is_holiday", F.lit(0.0)))


def class_weights(train: DataFrame, label: str = "label") -> DataFrame:
    """Weights n / (2 n_class) so both classes weigh the same."""
    counts = {r[label]: r["count"] for r in train.groupBy(label).count().collect()}
    n = sum(counts.values())
    m = F.create_map(*[F.lit(x) for k, c in counts.items() for x in (k, n / (2.0 * c))])
    return train.withColumn("weight", F.element_at(m, F.col(label)))


def zone_mode(train: DataFrame) -> str | None:
    r = train.filter(F.col("zone").isNotNull()).groupBy("zone").count().orderBy(F.col("count").desc(), "zone").first()
    return r["zone"] if r else None


def build_pipeline(n_train: int) -> Pipeline:
    idx = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_idx" for c in CATEGORICAL], handleInvalid="keep")
    ohe = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL],
                        handleInvalid="keep")
    imp = Imputer(inputCols=NUMERIC, outputCols=[f"{c}_imp" for c in NUMERIC], strategy="median")
    vec = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + [f"{c}_imp" for c in NUMERIC],
                          outputCol="raw_features")
    sc = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                            regParam=1.0 / max(n_train, 1), standardization=False, maxIter=100)
    return Pipeline(stages=[idx, ohe, imp, vec, sc, lr])


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    p = model.transform(df)
    return p.withColumn("score", vector_to_array("probability")[1])


def best_f1_threshold(scored: DataFrame) -> float:
    """Threshold (score >= t) with the largest F1 over distinct scores; ties take the higher threshold."""
    c = score_counts(scored, [])
    f1 = F.try_divide(2.0 * F.col("tp"), F.col("tp") + F.col("fp") + F.col("P"))
    best = c.select("score", f1.alias("f1")).orderBy(F.col("f1").desc_nulls_last(), F.col("score").desc()).first()
    return float(best["score"]) if best else 0.5


def fit_noshow(train: DataFrame, n_folds: int = 3, seed: int = 7):
    """Fit the weighted pipeline; pick the threshold by F1 on out-of-fold training scores."""
    train = class_weights(train).cache()
    n = train.count()
    folds = train.withColumn("_fold", F.pmod(F.xxhash64(F.col("booking_id"), F.lit(seed)), F.lit(n_folds)))
    oof = []
    for f in range(n_folds):
        tr = folds.filter(F.col("_fold") != f)
        va = folds.filter(F.col("_fold") == f)
        m = build_pipeline(n).fit(tr)
        oof.append(score(m, va).select("label", "score"))
    scored = oof[0]
    for o in oof[1:]:
        scored = scored.unionByName(o)
    scored = scored.cache()  # the search for the threshold reads the scores twice
    threshold = best_f1_threshold(scored)
    scored.unpersist()
    model = build_pipeline(n).fit(train)
    train.unpersist()
    return model, threshold


def expected_covers(bookings: DataFrame, scores: DataFrame, no_show_share: float) -> DataFrame:
    """Booked covers and those expected after no-shows, per venue, service day and shift.

    The model is trained with both classes weighing the same, so its scores are brought back to the
    real share of no-shows. Bookings without a score take that share itself.
    """
    weighted = F.col("score") * no_show_share
    risk = F.when(F.col("score").isNull(), F.lit(no_show_share)).otherwise(F.try_divide(weighted, weighted + (1 - F.col("score")) * (1 - no_show_share)))
    rows = bookings.select("booking_id", "venue_id", "reservation_date", "shift", "people").join(scores.select("booking_id", "score"), "booking_id", "left")
    plan = rows.groupBy("venue_id", "reservation_date", "shift").agg(
        F.count("*").alias("n_bookings"), F.sum("people").cast("long").alias("booked_covers"), F.count_if(F.col("score").isNull()).alias("n_unscored"),
        F.sum(F.col("people") * F.coalesce(risk, F.lit(no_show_share))).alias("expected_no_show_covers"))
    return plan.withColumn("expected_covers", F.col("booked_covers") - F.col("expected_no_show_covers"))
