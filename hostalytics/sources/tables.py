"""Declared schemas of the raw exports and a reader that applies them.

Every table is read with an explicit schema so no inference pass runs and
Parquet column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_REPORT = [
    ("venue_id", T.LongType()),
    ("source_file", T.StringType()),
    ("report_start", T.DateType()),
    ("report_end", T.DateType()),
    ("report_generated_on", T.DateType()),
    ("terminal_start", T.StringType()),
    ("terminal_end", T.StringType()),
    ("turn", T.StringType()),
]


def _schema(fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "till_tickets": _schema(_REPORT + [
        ("ticket_date", T.DateType()), ("document_id", T.StringType()),
        ("document_total", T.DoubleType()), ("receipt_count", T.LongType())]),
    "tip_lines": _schema(_REPORT + [
        ("document_id", T.StringType()), ("document_amount", T.DoubleType()),
        ("tip", T.DoubleType()), ("document_total", T.DoubleType())]),
    "article_sales": _schema(_REPORT + [
        ("department_code", T.LongType()), ("department_name", T.StringType()),
        ("article_code", T.LongType()), ("article_name", T.StringType()),
        ("units", T.DoubleType()), ("amount", T.DoubleType())]),
    "bookings": _schema([
        ("booking_id", T.LongType()), ("venue_id", T.LongType()), ("source_file", T.StringType()),
        ("reservation_date", T.DateType()), ("reservation_time", T.StringType()),
        ("created_date", T.DateType()), ("created_time", T.StringType()), ("people", T.LongType()),
        ("status", T.StringType()), ("shift", T.StringType()), ("origin", T.StringType()),
        ("referrer", T.StringType()), ("restaurant", T.StringType()), ("reservation_type", T.StringType()),
        ("table_code", T.StringType()), ("zone", T.StringType()), ("entered_by", T.StringType()),
        ("group_name", T.StringType()), ("reference", T.StringType()), ("reference_code", T.StringType())]),
    "booking_changes": _schema([
        ("seq", T.LongType()), ("booking_id", T.LongType()), ("venue_id", T.LongType()), ("op", T.StringType()),
        ("booking_date", T.DateType()), ("booking_time", T.StringType()), ("covers", T.LongType()),
        ("guest_name", T.StringType()), ("status", T.StringType()), ("notes", T.StringType()),
        ("changed_at", T.TimestampNTZType())]),
    "catalog_articles": _schema([
        ("article_code", T.LongType()), ("article_name", T.StringType()), ("article_short_name", T.StringType()),
        ("department_code", T.LongType()), ("department_name", T.StringType()), ("on_menu", T.BooleanType())]),
    "holidays": _schema([
        ("holiday_date", T.DateType()), ("holiday_name", T.StringType()), ("is_holiday", T.IntegerType()),
        ("weekday", T.StringType()), ("level", T.StringType())]),
    "local_events": _schema([
        ("event_id", T.StringType()), ("venue_id", T.LongType()), ("start_date", T.DateType()),
        ("end_date", T.DateType()), ("event_name", T.StringType()), ("category", T.StringType()),
        ("scope", T.StringType()), ("expected_impact", T.StringType()), ("demand_direction", T.StringType()),
        ("likely_slot", T.StringType()), ("suggested_intensity", T.LongType()), ("estimated", T.LongType()),
        ("source_url", T.StringType()), ("notes", T.StringType())]),
    "weather_lines": _schema([
        ("venue_id", T.LongType()), ("source_file", T.StringType()), ("line_no", T.IntegerType()),
        ("line", T.StringType())]),
    "invoice_words": _schema([
        ("venue_id", T.LongType()), ("document_name", T.StringType()), ("page", T.IntegerType()),
        ("x0", T.DoubleType()), ("y0", T.DoubleType()), ("x1", T.DoubleType()), ("y1", T.DoubleType()),
        ("text", T.StringType())]),
    "reviews": _schema([
        ("source_review_id", T.StringType()), ("platform", T.StringType()), ("venue_id", T.LongType()),
        ("author", T.StringType()), ("profile_detail", T.StringType()), ("rating", T.LongType()),
        ("review_date_relative", T.StringType()), ("review_date", T.DateType()), ("scraped_on", T.DateType()),
        ("visit_type", T.StringType()), ("price_range", T.StringType()), ("dishes", T.StringType()),
        ("review_text", T.StringType()), ("positive_aspects_text", T.StringType()),
        ("negative_aspects_text", T.StringType()), ("owner_response", T.StringType()),
        ("sentiment_source", T.StringType())]),
    "assistant_answers": _schema([
        ("answer_id", T.StringType()), ("provider", T.StringType()), ("prompt_id", T.StringType()),
        ("category", T.StringType()), ("prompt_text", T.StringType()), ("response_text", T.StringType()),
        ("simulated", T.BooleanType()), ("error", T.StringType())]),
    "sheet_rows": _schema([
        ("venue_id", T.LongType()), ("source_file", T.StringType()), ("row_no", T.IntegerType()),
        ("cells", T.ArrayType(T.StringType()))]),
    "column_mappings": _schema([
        ("mapping_id", T.StringType()), ("venue_id", T.LongType()), ("source_file", T.StringType()), ("entity", T.StringType()),
        ("header_row", T.IntegerType()), ("day_first", T.BooleanType()), ("confidence", T.DoubleType()), ("approved", T.BooleanType()),
        ("columns", T.ArrayType(_schema([("source", T.StringType()), ("target", T.StringType())])))]),
    "review_engagement": _schema([
        ("engagement_id", T.StringType()), ("venue_id", T.LongType()), ("author", T.StringType()), ("review_text", T.StringType()),
        ("is_local_guide", T.BooleanType()), ("author_n_reviews", T.LongType()), ("author_n_photos", T.LongType()),
        ("reactions", T.LongType()), ("ate_there", T.BooleanType()), ("edited", T.BooleanType())]),
    "advisor_requests": _schema([
        ("request_id", T.LongType()), ("venue_id", T.LongType()), ("kind", T.StringType()), ("date_from", T.DateType()),
        ("date_to", T.DateType()), ("article_code", T.LongType()), ("temperature_max", T.DoubleType()), ("temperature_min", T.DoubleType()),
        ("temperature_mean", T.DoubleType()), ("precipitation_mm", T.DoubleType()), ("precipitation_hours", T.DoubleType()),
        ("wind_speed_max", T.DoubleType()), ("sunshine_h", T.DoubleType()), ("event_intensity", T.LongType())]),
}

# Columns a row must carry to enter the bronze layer; other rows are quarantined.
REQUIRED: dict[str, list[str]] = {
    "till_tickets": ["ticket_date", "document_id", "document_total"],
    "tip_lines": ["document_id", "tip"],
    "article_sales": ["article_code", "units", "amount"],
    "bookings": ["reservation_date", "people", "status", "shift"],
}

# Main date column of each table, used for audits.
DATE_COLUMN: dict[str, str | None] = {
    "till_tickets": "ticket_date",
    "tip_lines": None,
    "article_sales": "report_start",
    "bookings": "reservation_date",
    "booking_changes": "booking_date",
    "local_events": "start_date",
    "weather_lines": None,
    "invoice_words": None,
    "reviews": "review_date",
    "assistant_answers": None,
    "catalog_articles": None,
    "holidays": "holiday_date",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessor: ``Tables(spark, dir).bookings`` reads the table on first use."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]
