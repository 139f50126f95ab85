"""Tables that compress well are spread over tasks, and results don't depend on it; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from hostalytics.operators import evaluation, gold, silver
from hostalytics.plans import modelling
from hostalytics.plans.context import Context

DAY = dt.date(2024, 1, 1)


def _tasks(df) -> int:
    return len({r.task for r in df.select(F.spark_partition_id().alias("task")).collect()})


def _tickets(spark):
    made = [(1, f"1-{i}", DAY + dt.timedelta(days=i % 20), float(i), 1, source, DAY) for i in range(200) for source in ("a.xls", "b.xls")]
    return spark.createDataFrame(made, "venue_id long, document_id string, ticket_date date, document_total double, receipt_count long, "
                                       "source_file string, report_generated_on date")


def test_copies_are_dropped_in_several_tasks(spark):
    tickets = silver.dedupe_tickets(_tickets(spark))
    assert _tasks(tickets) > 1 and {r.source_file for r in tickets.collect()} == {"b.xls"} and tickets.count() == 200
    made = [(i, DAY, time, f"{time}.xlsx", DAY, "14:00", "Sentada", 2, "software", "Sala", "1", "Cena") for i in range(100) for time in ("10:00:00", "11:00:00")]
    bookings = silver.dedupe_bookings(spark.createDataFrame(made, "booking_id long, created_date date, created_time string, source_file string, reservation_date date, "
                                      "reservation_time string, status string, people long, origin string, zone string, table_code string, shift string"))
    assert _tasks(bookings) > 1 and bookings.count() == 100 and {r.created_time for r in bookings.collect()} == {"11:00:00"}


def test_days_are_summed_in_several_tasks_and_count_a_document_once(spark):
    daily = gold.daily_revenue(_tickets(spark))
    assert _tasks(daily) > 1
    assert {(r.n_tickets, float(r.revenue) - 2 * sum(range(r.ticket_date.day - 1, 200, 20))) for r in daily.collect()} == {(10, 0.0)}


def test_shuffled_inputs_add_error_without_joining_permutations(spark):
    rows = spark.createDataFrame([(v, DAY + dt.timedelta(days=i), float(i), float(i), float(i), 1.0, [1.0, 0.0], [0.0, 0.0], [1.0, 1.0]) for v in (1, 2) for i in range(30)],
                                 "venue_id long, date date, target double, prediction double, used double, unused double, "
                                 "coefs array<double>, medians array<double>, scales array<double>")
    loss = evaluation.shuffled_input_loss(rows, ["used", "unused"], 4)
    found = {r.feature: r for r in loss.collect()}
    assert found["used"].mean_loss > 5 and found["unused"].mean_loss == 0 and found["used"].repeats == 4
    assert "Join" not in loss._jdf.queryExecution().toString()


def test_noshow_training_reads_saved_rows(spark, sf0001):
    plan = modelling._noshow_rows(Context(spark, sf0001))._jdf.queryExecution().toString()
    assert "Window" not in plan and "Join" not in plan


def test_audited_rows_are_dealt_out_once_before_grouping(spark):
    from hostalytics.operators import quality

    rows = spark.createDataFrame([(1, 2.0, DAY), (1, 2.0, DAY), (2, -0.0, DAY), (2, 0.0, DAY)], "id long, amount double, day date")
    found = quality.audit_tables({"t": (rows, "day")})
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning") == 1 and "REPARTITION_BY_NUM" in plan  # else each reading task groups all its rows
    assert found.first().duplicate_rows == 2


def test_tasks_grow_in_number_with_the_audited_rows(spark, monkeypatch):
    from hostalytics.functions import layout
    from hostalytics.operators import quality

    monkeypatch.setattr(layout, "TASK_ROWS", 10)
    n = int(spark.conf.get("spark.sql.shuffle.partitions")) + 5
    found = quality.bronze_audit({"t": spark.range(n * 10)}, {}, {})
    assert "hashpartitioning(id#" in (plan := found._jdf.queryExecution().executedPlan().toString()) and f", {n}), REPARTITION_BY_NUM" in plan
    assert found.first()["rows"] == n * 10


def test_daily_models_read_saved_days(spark, sf0001):
    c = Context(spark, sf0001)
    modelling.save_days(c)
    for table in (c.master, c.weather, c.bookings_all):
        plan = table._jdf.queryExecution().toString()
        assert "Window" not in plan and "Join" not in plan and "Aggregate" not in plan


def test_tasks_grow_in_number_with_the_tickets(spark, sf0001, monkeypatch):
    from hostalytics.functions import layout

    monkeypatch.setattr(layout, "TASK_ROWS", 10)
    c = Context(spark, sf0001)
    n = -(-c.raw.till_tickets.count() // 10)
    assert f", {n}), REPARTITION_BY_NUM" in c.tickets._jdf.queryExecution().executedPlan().toString()
