"""Silver layer: deduplicated, typed and flagged versions of the raw exports.

Deduplication keeps one copy per business key, the greatest struct of the
tie-break columns. Most rows have no copies, so they are dealt out by key
before they are sorted and reduced, and no group is ever materialised as a list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.layout import spread
from ..functions.parse import date_and_time
from ..functions.stats import safe_div, weekday0

# Booking statuses of the booking system and the five groups they fall into.
STATUS_GROUPS = {
    "Sentada": "completada",
    "Llegada": "completada",
    "Cuenta solicitada": "completada",
    "Confirmada": "completada",
    "Reconfirmada": "completada",
    "Cancelado por el cliente": "cancelada",
    "Cancelado por el restaurante": "cancelada",
    "No show": "no_show",
    "Pendiente": "pendiente",
    "A revisar": "pendiente",
    "Liberada": "liberada",
}

# States a booking may hold in the bookings app.
BOOKING_STATES = ["pendiente", "confirmada", "sentada", "cancelada", "no_show"]

_TICKET_COLS = ["venue_id", "document_id", "ticket_date", "document_total", "receipt_count", "source_file"]


def _keep_latest_copy(df: DataFrame, keys: list[str], order: list[str], cols: list[str], n_rows: int = 0) -> DataFrame:
    """One row per key: the copy with the greatest ``order`` tuple, then greatest remaining columns."""
    rest = [c for c in cols if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    out = spread(df, keys, n_rows).groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + rest])


def dedupe_tickets(till: DataFrame, n_rows: int = 0) -> DataFrame:
    """One row per (venue_id, document_id): latest report_generated_on, then greatest source_file.

    Copies whose total is null are dropped after the reduction. ``n_rows``, if known, bounds the rows of a task.
    """
    cols = _TICKET_COLS + ["report_generated_on"]
    out = _keep_latest_copy(till.select(*cols), ["venue_id", "document_id"],
                            ["report_generated_on", "source_file"], cols, n_rows)
    return out.filter(F.col("document_total").isNotNull()).select(*_TICKET_COLS)


def silver_tickets(till: DataFrame, quantile: float = 0.999) -> DataFrame:
    """Tickets with weekday (Monday 0), Monday flag and a flag for totals above the venue's quantile."""
    t = dedupe_tickets(till)
    q = t.groupBy("venue_id").agg(F.percentile("document_total", quantile).alias("_q"))
    out = t.join(q, "venue_id", "left")
    wd = weekday0(F.col("ticket_date"))
    return out.select(
        *_TICKET_COLS,
        wd.alias("weekday"),
        (wd == 0).alias("is_monday"),
        F.coalesce(F.col("document_total") > F.col("_q"), F.lit(False)).alias("high_total"),
    )


def silver_tips(tips: DataFrame) -> DataFrame:
    """Tip lines without page subtotals, one per document, with sum and ratio checks."""
    t = tips.withColumn("document_id", F.trim("document_id"))
    t = t.filter(~F.upper(F.col("document_id")).startswith("TOTAL")).distinct()
    cols = ["venue_id", "document_id", "report_generated_on", "source_file",
            "document_amount", "tip", "document_total"]
    t = _keep_latest_copy(t.select(*cols), ["venue_id", "document_id"],
                          ["report_generated_on", "source_file"], cols)
    expected = F.round(F.coalesce("document_amount", F.lit(0.0)) + F.coalesce("tip", F.lit(0.0)), 2)
    mismatch = F.abs(expected - F.round("document_total", 2)) > 0.01
    return t.select(
        "venue_id", "document_id", "document_amount", "tip", "document_total",
        F.coalesce(mismatch, F.lit(False)).alias("sum_mismatch"),
        F.coalesce(F.col("tip") > F.col("document_amount"), F.lit(False)).alias("tip_above_amount"),
        F.when(F.col("document_amount") != 0, safe_div(F.col("tip"), F.col("document_amount"))).alias("tip_ratio"),
    )


def silver_sales(sales: DataFrame) -> DataFrame:
    """Distinct sales lines; complimentary lines flagged with amount 0; period length and prices."""
    s = sales.distinct()
    comp = F.coalesce((F.col("amount") <= 0) & (F.col("units") > 0), F.lit(False))
    days = (F.datediff("report_end", "report_start") + 1).cast("int")
    s = s.withColumn("complimentary", comp).withColumn(
        "amount", F.when(comp, F.lit(0.0)).otherwise(F.col("amount")))
    return s.select(
        "venue_id", "source_file", "report_start", "report_end", "department_code", "department_name",
        "article_code", "article_name", "units", "amount", "complimentary",
        days.alias("period_days"),
        safe_div(F.col("units"), days).alias("units_per_day"),
        F.when(~F.col("complimentary") & (F.col("units") != 0),
               safe_div(F.col("amount"), F.col("units"))).alias("unit_price"),
    )


def status_group(col) -> F.Column:
    mapping = F.create_map(*[F.lit(x) for kv in STATUS_GROUPS.items() for x in kv])
    return F.element_at(mapping, col)


def dedupe_bookings(bookings: DataFrame) -> DataFrame:
    """One row per booking_id: latest created_date, created_time, then smallest source_file.

    Remaining ties (copies that differ elsewhere) are broken by the other columns, ascending.
    """
    ties = ["reservation_date", "reservation_time", "status", "people", "origin", "zone", "table_code", "shift"]
    w = Window.partitionBy("booking_id").orderBy(
        F.col("created_date").desc_nulls_last(), F.col("created_time").desc_nulls_last(),
        F.col("source_file").asc_nulls_last(), *[F.col(c).asc_nulls_last() for c in ties])
    return spread(bookings, ["booking_id"]).withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def booking_cutoff(till: DataFrame):
    """Largest ticket date of the till exports: bookings after it are not yet served."""
    return till.agg(F.max("ticket_date")).first()[0]


def silver_bookings(bookings: DataFrame, cutoff=None, apply_cutoff: bool = True) -> DataFrame:
    """Clean bookings: timestamps, unified origin, status groups, walk-in and lead-time fields.

    ``cutoff`` is an inclusive date; bookings for later dates are dropped when
    ``apply_cutoff`` is set.
    """
    b = dedupe_bookings(bookings)
    if apply_cutoff and cutoff is not None:
        b = b.filter(F.col("reservation_date") <= F.lit(cutoff))
    service = date_and_time(F.col("reservation_date"), F.col("reservation_time"))
    created = date_and_time(F.col("created_date"), F.col("created_time"))
    b = b.withColumn("service_ts", service).withColumn("created_ts", created)
    origin = F.when(F.col("origin") == "app-movil", F.lit("appmovil")).otherwise(F.col("origin"))
    walk_in = F.coalesce(origin == "walk in", F.lit(False))
    lead = F.timestamp_diff("SECOND", F.col("created_ts"), F.col("service_ts")) / 3600.0
    return b.select(
        "booking_id", "venue_id", "service_ts", "created_ts", "people", "status",
        status_group(F.col("status")).alias("status_group"),
        "shift", origin.alias("origin"), "zone", "table_code",
        walk_in.alias("is_walk_in"),
        F.coalesce(F.col("people") > 20, F.lit(False)).alias("is_large_group"),
        F.when(walk_in & (lead < -2), F.lit(None).cast("double")).otherwise(lead).alias("lead_hours"),
        F.coalesce(F.col("created_ts") > F.col("service_ts"), F.lit(False)).alias("created_after_service"),
        F.coalesce(F.col("table_code").contains("-") | F.col("table_code").contains(":"),
                   F.lit(False)).alias("table_is_date"),
        "reservation_date", "restaurant", "reservation_type", "reference_code", "created_date",
    )


SILVER_BOOKING_COLUMNS = ["booking_id", "venue_id", "service_ts", "created_ts", "people", "status",
                          "status_group", "shift", "origin", "zone", "table_code", "is_walk_in",
                          "is_large_group", "lead_hours", "created_after_service", "table_is_date"]


def silver_calendars(events: DataFrame, holidays: DataFrame, excluded_categories=("obras",)) -> DataFrame:
    """Events without excluded categories plus one row per holiday date."""
    keep = ~F.coalesce(F.col("category").isin(list(excluded_categories)), F.lit(False))
    end = F.coalesce("end_date", "start_date")
    ev = events.filter(keep).select(
        F.lit("event").alias("kind"), F.col("event_id").alias("key"), "venue_id", "start_date",
        end.alias("end_date"), F.col("event_name").alias("name"), "category",
        F.col("suggested_intensity").alias("intensity"),
        F.coalesce(F.col("start_date") > F.col("end_date"), F.lit(False)).alias("bad_interval"))
    hol = holiday_names(holidays).select(
        F.lit("holiday").alias("kind"), F.date_format("holiday_date", "yyyy-MM-dd").alias("key"),
        F.lit(None).cast("bigint").alias("venue_id"), F.col("holiday_date").alias("start_date"),
        F.col("holiday_date").alias("end_date"), F.col("holiday_name").alias("name"),
        F.lit(None).cast("string").alias("category"), F.lit(None).cast("bigint").alias("intensity"),
        F.lit(False).alias("bad_interval"))
    return ev.unionByName(hol)


def holiday_names(holidays: DataFrame) -> DataFrame:
    """One row per holiday date (is_holiday = 1): the name of the smallest level in text order."""
    h = holidays.filter(F.col("is_holiday") == 1)
    return h.groupBy("holiday_date").agg(
        F.min(F.struct("level", "holiday_name")).getField("holiday_name").alias("holiday_name"))


def booking_state(changes: DataFrame, return_rejected: bool = False):
    """Compact the booking change log into the latest valid state per booking.

    Changes apply in ``seq`` order. A change is rejected when no earlier valid
    create exists for its booking, when covers <= 0, or when its status is not
    one of the booking states. Per field, the value of the latest valid change
    that sets it wins; cancel is a state.
    """
    c = changes.distinct()
    status_ok = F.col("status").isNull() | F.col("status").isin(BOOKING_STATES)
    covers_ok = F.col("covers").isNull() | (F.col("covers") > 0)
    base_ok = status_ok & covers_ok
    w = Window.partitionBy("booking_id")
    first_create = F.min(F.when((F.col("op") == "create") & base_ok, F.col("seq"))).over(w)
    c = c.withColumn("_first_create", first_create)
    valid = base_ok & F.col("_first_create").isNotNull() & (F.col("seq") >= F.col("_first_create")) & \
        F.col("op").isin("create", "update", "cancel")
    reason = (F.when(F.col("_first_create").isNull() | (F.col("seq") < F.col("_first_create")),
                     F.lit("no earlier create"))
              .when(~covers_ok, F.lit("covers not positive"))
              .when(~status_ok, F.lit("invalid status"))
              .otherwise(F.lit("unknown operation")))
    c = c.withColumn("_valid", F.coalesce(valid, F.lit(False))).withColumn("_reason", reason)
    eff_status = (F.when(F.col("op") == "cancel", F.lit("cancelada"))
                  .when(F.col("op") == "create", F.coalesce("status", F.lit("pendiente")))
                  .otherwise(F.col("status")))
    v = c.withColumn("_status", eff_status)

    def latest(col):
        return F.max_by(F.when(F.col("_valid"), F.col(col)),
                        F.when(F.col("_valid") & F.col(col).isNotNull(), F.col("seq")))

    state = v.groupBy("booking_id").agg(
        F.max_by(F.when(F.col("_valid"), F.col("venue_id")), F.when(F.col("_valid"), F.col("seq"))).alias("venue_id"),
        latest("booking_date").alias("booking_date"),
        latest("booking_time").alias("booking_time"),
        latest("covers").alias("covers"),
        latest("guest_name").alias("guest_name"),
        latest("_status").alias("status"),
        latest("notes").alias("notes"),
        F.min_by(F.col("changed_at"), F.when(F.col("_valid") & (F.col("op") == "create"), F.col("seq"))).alias("created_at"),
        F.max_by(F.col("changed_at"), F.when(F.col("_valid"), F.col("seq"))).alias("updated_at"),
        F.count_if(F.col("_valid")).alias("n_changes"),
        F.count_if(~F.col("_valid")).alias("n_rejected"),
        F.max(F.col("_first_create").isNotNull()).alias("_has_create"),
    ).filter("_has_create").drop("_has_create")
    if return_rejected:
        rejected = c.filter(~F.col("_valid")).select(
            *[x for x in changes.columns], F.col("_reason").alias("reason"))
        return state, rejected
    return state
