"""Operators on small hand-built tables, checked against values worked out by hand or brute force."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from hostalytics.operators import baskets, classifier, panel, retrieval, silver

D = dt.date


def test_lagged_ewma_skips_nulls_but_ages_them(spark):
    rows = [(1, 10, i, v) for i, v in enumerate([3.0, None, 5.0, 9.0, 2.0])]
    df = spark.createDataFrame(rows, "venue_id bigint, article_code bigint, period_index int, units double")
    out = [r.ewma for r in panel.lagged_ewma(df).orderBy("period_index").collect()]
    assert out[0] is None
    assert np.allclose(out[1:], [3.0, 3.0, 4.6, 7.3076923], atol=1e-6)


def test_booking_state_rules(spark):
    ts = dt.datetime(2025, 1, 1, 12)
    rows = [(1, 5, 1, "update", None, None, 3, None, None, None, ts),
            (2, 5, 1, "create", D(2025, 2, 1), "21:00", 2, "Ana", None, None, ts),
            (3, 5, 1, "update", None, "21:30", None, None, "confirmada", None, ts),
            (3, 5, 1, "update", None, "21:30", None, None, "confirmada", None, ts),
            (4, 5, 1, "update", None, None, 0, None, None, None, ts),
            (5, 5, 1, "update", None, None, None, None, "Confirmada", None, ts),
            (6, 6, 1, "update", None, None, 4, None, None, None, ts),
            (7, 5, 1, "cancel", None, None, None, None, None, None, ts)]
    df = spark.createDataFrame(rows, "seq bigint, booking_id bigint, venue_id bigint, op string, booking_date date, "
                                     "booking_time string, covers bigint, guest_name string, status string, "
                                     "notes string, changed_at timestamp_ntz")
    out = silver.booking_state(df).collect()
    assert len(out) == 1
    s = out[0]
    assert (s.booking_id, s.booking_time, s.covers, s.status, s.n_changes, s.n_rejected) == (5, "21:30", 2, "cancelada", 3, 3)


def _brute_tfidf(texts: dict[str, str]):
    import re
    import unicodedata

    def norm(t):
        t = "".join(c for c in unicodedata.normalize("NFKD", t) if not unicodedata.combining(c))
        return " ".join(t.lower().split())

    docs = {}
    for k, t in texts.items():
        toks = re.findall(r"[^\W_]{2,}", norm(t))
        docs[k] = Counter(toks + [f"{a} {b}" for a, b in zip(toks, toks[1:])])
    n = len(docs)
    df = Counter(term for c in docs.values() for term in c)
    out = {}
    for k, c in docs.items():
        w = {t: tf * (math.log((1 + n) / (1 + df[t])) + 1) for t, tf in c.items()}
        z = math.sqrt(sum(v * v for v in w.values()))
        out.update({(k, t): v / z for t, v in w.items()})
    return out


def test_tfidf_index_matches_brute_force(spark):
    texts = {"a": "Paella rica, paella buena", "b": "Servicio lento; la paella fría", "c": "Terraza agradable"}
    chunks = spark.createDataFrame(list(texts.items()), "chunk_id string, text string")
    postings, _ = retrieval.tfidf_index(chunks)
    got = {(r.chunk_id, r.term): r.weight for r in postings.collect()}
    want = _brute_tfidf(texts)
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_resolve_department_pseudo_codes(spark):
    rows = [(1, D(2024, 1, 1), 7, 10, "BEBIDAS"), (1, D(2024, 1, 8), 7, 99, "APARTADO"),
            (1, D(2024, 1, 15), 7, 20, "COMIDAS"), (1, D(2024, 1, 22), 7, 98, "SUGERENCIAS"),
            (1, D(2024, 1, 22), 8, 98, "SUGERENCIAS")]
    df = spark.createDataFrame([(v, d, D(2024, 1, 7), "f", a, "X", 1.0, 1.0, False, c, n) for v, d, a, c, n in rows],
                               "venue_id bigint, report_start date, report_end date, source_file string, "
                               "article_code bigint, article_name string, units double, amount double, "
                               "complimentary boolean, department_code bigint, department_name string")
    out = {(r.article_code, r.report_start): r.department_code for r in panel.resolve_department(df).collect()}
    assert out[(7, D(2024, 1, 8))] == 20
    assert out[(7, D(2024, 1, 22))] == 20
    assert out[(8, D(2024, 1, 22))] == 98


def test_generic_quality_helpers(spark):
    from hostalytics.operators import quality
    df = spark.createDataFrame([(1, 1.0, 2.0, 3.0), (1, None, 2.0, 2.05), (2, 1.0, None, None), (2, None, 1.0, 1.0)],
                               "k bigint, a double, b double, t double")
    flags = {(r.k, r.t): r.sum_mismatch for r in quality.check_sum(df, "a", "b", "t").collect()}
    assert flags == {(1, 3.0): False, (1, 2.05): True, (2, None): False, (2, 1.0): False}
    med = [r.a for r in quality.impute_numeric(df, "a", ["k"], "median").collect()]
    assert med == [1.0, 1.0, 1.0, 1.0]
    drawn = quality.impute_numeric(df, "a", ["k"], "draw").collect()
    assert all(r.a == 1.0 for r in drawn)
    again = quality.impute_numeric(df.repartition(3), "a", ["k"], "draw").collect()
    assert sorted(str((r.k, r.a, r.b)) for r in drawn) == sorted(str((r.k, r.a, r.b)) for r in again)
    cat = spark.createDataFrame([(1, "x"), (1, "y"), (1, "y"), (1, None), (2, None)], "k bigint, z string")
    assert sorted(str((r.k, r.z)) for r in quality.impute_categorical(cat, "z", ["k"]).collect()) == sorted(
        str(t) for t in [(1, "x"), (1, "y"), (1, "y"), (1, "y"), (2, None)])
    kept, dups = quality.dedupe_keys(cat.withColumn("o", F.lit(1)), ["k"], ["z"], keep="first")
    assert kept.count() == 2 and dups.count() == 4
    u = quality.union_sources([df.select("k", "a"), df.select("k", "t")])
    assert u.columns == ["k", "a", "t"] and u.count() == 8


def test_export_table_writes_three_forms(spark):
    import os
    import tempfile
    from hostalytics.plans.layers import export_table
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.createDataFrame([(1, ["a", "b"]), (2, [])], "k bigint, l array<string>")
    export_table(df, folder, "t", sample_rows=1)
    assert spark.read.parquet(f"{folder}/t.parquet").count() == 2
    csv = spark.read.option("header", True).csv(f"{folder}/t.csv").orderBy("k").collect()
    assert [r.l for r in csv] == ['["a","b"]', "[]"]
    assert spark.read.json(f"{folder}/t_sample.json").count() == 1
    assert os.path.isdir(f"{folder}/t_sample.json")


def test_sparse_panel_counts_cells_with_null_units_as_observed(spark):
    import datetime as dt
    from hostalytics.operators.panel import panel_sparse
    day = dt.date(2024, 1, 1)
    kind = "venue_id long, report_start date, report_end date, article_code long, article_name string, department_code long, units double, amount double"
    sales = spark.createDataFrame([(1, day, day, 5, "A", 2, None, 1.0)], kind)
    periods = spark.createDataFrame([(1, 0, day, day)], "venue_id long, period_index int, report_start date, report_end date")
    row = panel_sparse(sales, periods).first()
    assert row.target_observed and row.units is None


def test_stratified_folds_share_out_a_rare_label(spark):
    from hostalytics.operators.linear import stratified_folds
    df = spark.range(2000).select("id", (F.col("id") % 20 == 0).cast("double").alias("label"))
    sizes = {(r.label, r._fold): r["count"] for r in stratified_folds(df, "id", "label", 5).groupBy("label", "_fold").count().collect()}
    assert sizes == {(label, fold): n for label, n in ((0.0, 380), (1.0, 20)) for fold in range(5)}


def test_validation_history_ends_at_the_fold_origin(spark):
    from hostalytics.operators.evaluation import fold_history
    sparse = spark.createDataFrame([(1, 5, i, u, True) for i, u in enumerate([2.0, 4.0, 90.0, 70.0])],
                                   "venue_id bigint, article_code bigint, period_index int, units double, target_observed boolean")
    folds = spark.createDataFrame([(1, 1, i, "train" if i < 2 else "valid") for i in range(4)],
                                  "venue_id bigint, fold int, period_index int, role string")
    rows = {r.period_index: (r.role, r.units, r.lag_1, r.expanding_mean, r.prior_obs) for r in fold_history(sparse, folds).collect()}
    assert rows == {0: ("train", 2.0, None, None, 0), 1: ("train", 4.0, 2.0, 2.0, 1),
                    2: ("valid", 90.0, 4.0, 3.0, 2), 3: ("valid", 70.0, 4.0, 3.0, 2)}


def test_roc_points_are_summed_in_several_tasks(spark):
    from hostalytics.operators import evaluation

    made = [(i, (i * 37 % 500) / 500, int(i * 7 % 11 < 4)) for i in range(900)]
    scores = spark.createDataFrame(made, "booking_id long, score double, label int")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        counts = evaluation.score_counts(scores, []).select("*", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len({r.task for r in counts}) > 1 and len(counts) == 500
    assert all((r.tp, r.fp) == tuple(sum(y == want for _, s, y in made if s >= r.score) for want in (1, 0)) for r in counts)
    ones, zeros = [s for _, s, y in made if y], [s for _, s, y in made if not y]
    area = sum((a > b) + (a == b) / 2 for a in ones for b in zeros) / len(ones) / len(zeros)
    assert abs(evaluation.roc_and_cutoff(scores).where("kind = 'summary'").first().auc - area) < 1e-9


def test_dish_pairs_count_each_invoice_once(spark):
    # made-up invoice items for the test
    rows = [("i1", "Croquetas."), ("i1", "croquetas INVITA"), ("i1", "Vino, tinto"), ("i2", "CROQUETAS"), ("i2", "Pan"), ("i3", "Vino tinto"), ("i3", "croquetas"),
            ("i4", "Pan"), ("i5", "invitado"), ("i5", None)]
    items = spark.createDataFrame(rows, "document_name string, description string")
    got = {(r.product_a, r.product_b): tuple(r)[2:] for r in baskets.dish_pairs(items).collect()}
    assert got == {("CROQUETAS", "VINO TINTO"): (2, 3, 2, 0.5, 2 / 3, 1.0, 2 * 4 / 6), ("CROQUETAS", "PAN"): (1, 3, 2, 0.25, 1 / 3, 0.5, 4 / 6)}


def test_expected_covers_undo_class_weights(spark):
    # made-up bookings for the test; a score of one half is the average booking, whose risk is the real share
    day = D(2025, 5, 1)
    bookings = spark.createDataFrame([("a", 1, day, "noche", 4), ("b", 1, day, "noche", 2), ("c", 1, day, None, 3)], "booking_id string, venue_id long, reservation_date date, shift string, people long")
    scores = spark.createDataFrame([("a", 0.5), ("b", None), ("c", 1.0)], "booking_id string, score double")
    got = {r["shift"]: r for r in classifier.expected_covers(bookings, scores, 0.1).collect()}
    assert (got["noche"].n_bookings, got["noche"].booked_covers, got["noche"].n_unscored) == (2, 6, 1)
    assert abs(got["noche"].expected_no_show_covers - 0.6) < 1e-9 and abs(got[None].expected_covers) < 1e-9


def test_ewma_of_a_long_history_uses_running_sums(spark):
    values = [None if i % 7 == 3 or 600 < i < 900 else float(i * 37 % 101) for i in range(1500)]
    rows = spark.createDataFrame([(1, 5, i, v) for i, v in enumerate(values)], "venue_id long, article_code long, period_index int, units double")
    out = panel.lagged_ewma(rows)
    assert "collect_list" not in out._jdf.queryExecution().toString()  # a stored history makes the work quadratic
    top = below = 0.0
    for value, row in zip(values, out.orderBy("period_index").collect()):
        assert (row.ewma is None) == (below == 0) and (below == 0 or abs(row.ewma - top / below) < 1e-9)
        top, below = top / 2 + (value or 0.0), below / 2 + (value is not None)


def test_search_scores_every_chunk_in_any_number_of_blocks(spark):
    from hostalytics.operators import retrieval

    # made-up reviews and questions that share a common word
    texts = {f"c{i:02d}": f"comida {'buena' if i % 2 else 'fria'} plato{i % 5}" for i in range(40)}
    asked = {"p1": "comida buena plato3", "p2": "comida fria", "p3": "comida buena plato3", "p4": "nada"}
    postings, idf = retrieval.tfidf_index(spark.createDataFrame(list(texts.items()), "chunk_id string, text string"))
    queries = spark.createDataFrame(list(asked.items()), "prompt_id string, prompt_text string")
    weights, rarity = {}, {r.term: r.idf for r in idf.collect()}
    for r in postings.collect():
        weights.setdefault(r.chunk_id, {})[r.term] = r.weight
    want = set()
    for prompt, text in asked.items():
        words = text.split()
        own = {t: rarity[t] for t in words + [" ".join(pair) for pair in zip(words, words[1:])] if t in rarity}
        norm = sum(w * w for w in own.values()) ** 0.5
        scored = sorted((-round(sum(w * weights[c].get(t, 0.0) for t, w in own.items()) / norm, 9), c) for c in texts if own)
        want |= {(prompt, rank, c, -s) for rank, (s, c) in enumerate(scored[:4], 1) if -s >= 0.05}
    for blocks in (1, 7, 50):  # with 50, some blocks have no chunk
        got = retrieval.tfidf_search(queries, postings, idf, blocks=blocks).collect()
        assert {(r.prompt_id, r.rank, r.chunk_id, round(r.score, 9)) for r in got} == want


def test_article_panels_are_dealt_over_several_tasks(spark):
    # made-up sales: a small table whose grid of articles and periods is far larger
    days = [dt.date(2024, 1, 1) + dt.timedelta(weeks=i) for i in range(40)]
    periods = spark.createDataFrame([(1, i, d, d + dt.timedelta(days=6)) for i, d in enumerate(days)],
                                    "venue_id long, period_index int, report_start date, report_end date")
    sales = spark.createDataFrame([(1, a, days[a % 40], days[a % 40] + dt.timedelta(days=6), 2.0, 5.0) for a in range(100)],
                                  "venue_id long, article_code long, report_start date, report_end date, units double, amount double")
    filled = panel.fill_forward_backward(panel.panel_zero_filled(sales, periods)).withColumn("task", F.spark_partition_id()).collect()
    assert len(filled) == 4000 and len({r.task for r in filled}) > 1 and {r.price_filled for r in filled} == {2.5}
