"""Model jobs beat their naive baselines; sketches meet their accuracy bounds; history never sees the future."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from hostalytics.operators import features, gold, silver
from hostalytics.plans import jobs, modelling
from hostalytics.sources.tables import read_table


def _mae(df, a="prediction", b="actual"):
    return df.agg(F.avg(F.abs(F.col(a) - F.col(b)))).first()[0]


def test_revenue_model_beats_training_mean(spark, sf001):
    pred = modelling.revenue_forecast(spark, sf001)
    base = jobs.daily_baselines(spark, sf001).filter(F.col("model") == "train_mean")
    test_days = jobs.temporal_holdout(spark, sf001).filter(F.col("split") == "test")
    assert pred.count() == test_days.count()
    assert pred.filter(F.col("prediction") < 0).count() == 0
    assert _mae(pred) < _mae(base)


def test_article_model_beats_persistence(spark, sf001):
    from hostalytics.plans.context import Context
    pred = modelling.article_sales_forecast(spark, sf001)
    table, _ = modelling.article_table(Context(spark, sf001))
    test = table.filter(F.col("split") == "test").select("venue_id", "article_code", "period_index", "lag_1", "target")
    j = pred.join(test, ["venue_id", "article_code", "period_index"])
    assert j.count() == test.count() == pred.count()
    assert _mae(j) < _mae(j.withColumn("prediction", F.col("lag_1")))


def test_noshow_model_ranks_better_than_base_rate(spark, sf001):
    scored = modelling.noshow_model(spark, sf001).withColumn("model", F.lit("m"))
    from hostalytics.operators.evaluation import pr_curve_threshold
    ap = pr_curve_threshold(scored).first()["average_precision"]
    base = scored.agg(F.avg("label")).first()[0]
    assert ap > base


def test_approximate_quantiles_within_rank_bound(spark, sf001):
    approx = jobs.approx_ticket_quantiles(spark, sf001).collect()
    t = silver.dedupe_tickets(read_table(spark, sf001, "till_tickets")).withColumn(
        "month", F.trunc("ticket_date", "month")).toPandas()
    for r in approx:
        vals = np.sort(t[(t.venue_id == r.venue_id) & (t.month == r.month)].document_total.to_numpy())
        n = len(vals)
        for p, q in [(0.1, r.q10), (0.5, r.q50), (0.9, r.q90), (0.99, r.q99)]:
            ranks = np.where(vals == q)[0]
            assert len(ranks) and np.min(np.abs(ranks + 1 - p * n)) <= max(0.01 * n, 1)


def test_approximate_distinct_within_bounds(spark, sf001):
    approx = jobs.approx_distinct_documents(spark, sf001)
    exact = read_table(spark, sf001, "till_tickets").groupBy("venue_id", F.trunc("ticket_date", "month").alias("month")).agg(
        F.count_distinct("document_id").alias("exact"))
    rel = approx.join(exact, ["venue_id", "month"]).select(
        (F.abs(F.col("approx_documents") - F.col("exact")) / F.col("exact")).alias("e")).toPandas().e
    assert (rel <= 0.10).all() and (rel <= 0.05).mean() >= 0.95


def test_history_features_ignore_later_rows(spark, sf0001):
    daily = gold.daily_revenue(silver.dedupe_tickets(read_table(spark, sf0001, "till_tickets")))
    last = daily.agg(F.max("ticket_date")).first()[0]
    changed = daily.withColumn("revenue", F.when(F.col("ticket_date") == F.lit(last), F.col("revenue") * 10)
                               .otherwise(F.col("revenue")).cast("decimal(18,2)"))
    a = features.revenue_history_features(daily).filter(F.col("ticket_date") < F.lit(last))
    b = features.revenue_history_features(changed).filter(F.col("ticket_date") < F.lit(last))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_repartitioning_does_not_change_results(spark, sf0001):
    till = read_table(spark, sf0001, "till_tickets")
    a = gold.daily_revenue(silver.dedupe_tickets(till))
    b = gold.daily_revenue(silver.dedupe_tickets(till.repartition(7, "source_file")))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_logistic_fits_read_saved_rows(spark, sf0001, monkeypatch):
    from hostalytics.operators import linear
    from hostalytics.plans import modelling

    seen = []
    monkeypatch.setattr(linear, "ols_summary", lambda *_: [])
    monkeypatch.setattr(linear, "logistic_summary", lambda rows, *_: seen.append(rows) or [])
    monkeypatch.setattr(linear, "select_logistic", lambda rows, *_: seen.append(rows) or [])
    modelling.linear_model_summary(spark, sf0001)
    modelling.logistic_selection(spark, sf0001)
    plans = [rows._jdf.queryExecution().toString() for rows in seen]
    assert len(plans) == 3 and not any("Window" in plan or "Join" in plan for plan in plans)  # else every pass joins the tables again


def test_poisson_fits_read_saved_rows(spark, sf001, monkeypatch):
    from pyspark.ml.regression import GeneralizedLinearRegression

    seen, fit = [], GeneralizedLinearRegression.fit
    monkeypatch.setattr(GeneralizedLinearRegression, "fit", lambda self, rows: seen.append(rows) or fit(self, rows))
    assert modelling.poisson_demand(spark, sf001).count()
    plans = [rows._jdf.queryExecution().toString() for rows in seen]
    assert plans and not any("Window" in plan or "Join" in plan for plan in plans)  # else every task reports on all those steps


def test_coming_bookings_come_from_saved_rows(spark, sf0001, monkeypatch):
    from hostalytics.operators import classifier

    seen, build = [], classifier.noshow_features
    facts = spark.createDataFrame([("", 0.5, "Sala", ["Cena"], ["web"], ["Sala"])],
                                  "path string, threshold double, usual_zone string, shift array<string>, origin array<string>, zone array<string>")
    monkeypatch.setattr(modelling, "read_layer", lambda *_: facts)
    monkeypatch.setattr(modelling.PipelineModel, "load", lambda path: None)
    monkeypatch.setattr(classifier, "score", lambda model, rows: rows.withColumn("score", F.lit(0.5)))
    monkeypatch.setattr(classifier, "noshow_features", lambda bookings, *rest: seen.append(bookings) or build(bookings, *rest))
    monkeypatch.setattr(classifier, "expected_covers", lambda coming, *_: seen.append(coming) or coming)
    modelling.score_bookings(spark, sf0001)
    modelling.overbooking_plan(spark, sf0001)
    plans = [rows._jdf.queryExecution().toString() for rows in seen]
    assert len(plans) == 3 and not any("Window" in plan for plan in plans)  # else each use removes the copies of all bookings again


def test_logistic_selection_scores_without_row_vectors(spark, monkeypatch):
    from pyspark.ml.classification import LogisticRegressionModel

    from hostalytics.operators import linear

    monkeypatch.setattr(LogisticRegressionModel, "transform", None)
    rows = spark.createDataFrame([(float(i % 5), float(i % 3), float(i % 5 > 2 or i % 7 == 0)) for i in range(200)], "a double, b double, y double")
    steps = linear.select_logistic(rows, ["a", "b"], "y")
    assert [step[3] for step in steps] == [None, "a"]


def test_logistic_candidates_are_fitted_together(spark, monkeypatch):
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    from hostalytics.operators import linear

    rows = spark.createDataFrame([(float(i % 5), float(i % 3) * 40, 7.0, float(i % 5 > 2 or i % 7 == 0)) for i in range(200)], "a double, b double, c double, y double")
    data = VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(rows)
    fit = LogisticRegression(labelCol="y", regParam=1 / 200, standardization=False, tol=1e-12).fit(data)
    monkeypatch.setattr(LogisticRegression, "fit", None)  # one fit for each candidate would go through the rows hundreds of times
    [(loglik, found)] = linear._logit_fits(rows, "y", [{"": 0.0, "a": 0.0, "b": 0.0, "c": 0.0}])
    assert np.allclose([found[t] for t in ("", "a", "b", "c")], [fit.intercept, *fit.coefficients], atol=1e-4) and loglik < 0
    assert [step[3] for step in linear.select_logistic(rows, ["a", "b", "c"], "y")] == [None, "a"]
    assert {step[3] for step in linear.select_logistic(rows, ["a", "b", "c"], "y", "backward")} == {None, "b", "c"}
    assert linear.select_logistic(rows.withColumn("y", F.lit(1.0)), ["a"], "y") == [("forward", 0, "start", None, 2.0)]
