"""Requests put to the adviser, the choice between models, and what terms add to a model."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from hostalytics.operators import linear
from hostalytics.plans import advisor, modelling
from hostalytics.plans.layers import read_layer
from hostalytics.session import layer_dir


@pytest.fixture(scope="module")
def asked(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/advisor_requests.parquet").toPandas()
    return rows.set_index("request_id")


def test_history_is_the_gold_table(spark, sf0001, asked):
    got = advisor.history_requests(spark, sf0001).toPandas()
    assert len(got) and not got.duplicated(["request_id", "date"]).any()
    for row in got.itertuples():
        request = asked.loc[row.request_id]
        assert request.kind == "historico" and request.date_from <= row.date <= (request.date_to or request.date_from)


def test_forecasts_load_their_models(spark, sf001):
    asked = spark.read.parquet(f"{sf001}/advisor_requests.parquet").toPandas().set_index("request_id")
    got = advisor.forecast_requests(spark, sf001).toPandas().set_index("request_id")
    assert set(got.index) == set(asked.index[asked.kind.isin(["facturacion", "ticket"])])
    ok = got[got.status == "ok"]
    assert (ok.prediction >= 0).all() and ok["mode"].notna().all() and got[got.status == "rejected"][["mode", "prediction"]].isna().all(None)
    plain = asked.loc[ok.index][[*advisor.ASSUMED, "event_intensity"]].isna().all(axis=1)
    assert (ok.difference[plain] == 0).all()
    known = ok[ok["mode"] == "historical"]
    gold = read_layer(spark, "gold_days", layer_dir(spark, sf001)).groupBy("venue_id").agg(F.avg("revenue").cast("double").alias("facturacion"), F.avg("avg_ticket").alias("ticket")).toPandas().set_index("venue_id")
    mean = [gold.loc[asked.loc[i].venue_id, kind] for i, kind in known.kind.items()]
    money = known.kind == "facturacion"
    assert (known.actual - known.prediction).abs()[money].mean() <= 1.1 * (known.actual - mean).abs()[money].mean()
    spark_fit, fits = advisor._fit_daily, []
    advisor._fit_daily = lambda *own: fits.append(own) or spark_fit(*own)
    try:
        again = advisor.forecast_requests(spark, sf001).toPandas().set_index("request_id").loc[got.index]
    finally:
        advisor._fit_daily = spark_fit
    assert not fits and np.allclose(again.prediction, got.prediction, equal_nan=True)


def test_articles_in_known_and_coming_periods(spark, sf0001, asked):
    got = advisor.article_requests(spark, sf0001).toPandas().set_index("request_id")
    assert set(got.index) == set(asked.index[asked.kind == "articulo"])
    ok = got[got.status == "ok"]
    assert (ok.prediction >= 0).all() and (ok.actual.notna() == (ok["mode"] == "historical")).all()
    for i, row in ok.iterrows():
        assert row.period_start <= asked.loc[i].date_from <= row.period_end
        whole = asked.loc[i][advisor.ASSUMED].notna().all()
        assert not (row.partial_context and (whole or row["mode"] == "historical"))


def test_terms_of_a_logistic_model(spark):
    rng = np.random.default_rng(2)
    rows = [(float(n), rng.choice(["a", "b", None]), "same") for n in rng.integers(1, 9, 400)]
    rows = [(n, kind, one, bool(rng.random() < 1 / (1 + np.exp(2 - 0.3 * n - (kind == "b"))))) for n, kind, one in rows]
    got = {r[0]: r[1:] for r in linear.logistic_term_importance(spark.createDataFrame(rows, "n double, kind string, one string, y boolean"), ["n"], ["kind", "one"], "y")}

    def r2(columns):
        """The same fit by Newton steps."""
        y = np.array([r[3] for r in rows], float)
        x = np.column_stack([np.ones(len(rows)), *columns])
        penalty, beta = np.diag([0.0] + [1.0] * len(columns)), np.zeros(len(columns) + 1)
        for _ in range(50):
            p = 1 / (1 + np.exp(-x @ beta))
            beta -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (p - y) + penalty @ beta)
        log_likelihood = lambda p: np.sum(np.log(np.where(y == 1, p, 1 - p)))
        return 1 - log_likelihood(1 / (1 + np.exp(-x @ beta))) / log_likelihood(np.full(len(y), y.mean()))

    n = np.array([r[0] for r in rows])
    kinds = [np.array([(r[1] or linear.MISSING_LEVEL) == level for r in rows], float) for level in ("b", linear.MISSING_LEVEL)]
    assert got["n"] == pytest.approx((r2([n, *kinds]), r2(kinds), r2([n, *kinds]) - r2(kinds)), abs=1e-5)
    assert got["kind"][1] == pytest.approx(r2([n]), abs=1e-5) and got["one"][2] == 0
    assert linear.logistic_term_importance(spark.createDataFrame([(1.0, "a", True)], "n double, kind string, y boolean"), ["n"], ["kind"], "y") == []


def test_best_family_is_chosen_and_saved(spark):
    first = dt.date(2024, 1, 1)
    rows = spark.createDataFrame([(v, first + dt.timedelta(i), 100.0 * v + 10.0 * (i % 7), float(i % 7), 100.0 * v) for v in (1, 2) for i in range(60)],
                                 "venue_id long, date date, target double, weekday double, venue_level double")
    errors = modelling._fold_errors(spark, rows, ["weekday", "venue_level"], 2)
    assert all(len(own) == 2 for own in errors.values()) and sum(errors["ridge", 0]) < 0.2 * sum(errors["baseline", 0])
    assert modelling._fold_errors(spark, rows.where("weekday = 9"), ["weekday"], 2) == {}
    folder = f"{layer_dir(spark, 'made up')}/choice"
    modelling._save_family(spark, rows, ["weekday", "venue_level"], "ridge", 0, f"{folder}/family")
    saved = read_layer(spark, "family", folder).first()
    assert saved.family == "ridge" and spark.read.parquet(saved.path).count() == 2
