"""Shared derived tables for jobs, built lazily from one data folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import calendar, gold, reviews, silver
from ..sources import weather
from ..sources.tables import Tables


class Context:
    """Lazily built silver and gold tables of one data folder; each is a plan, not data."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.raw = Tables(spark, data_dir)

    @cached_property
    def tickets(self) -> DataFrame:
        return silver.dedupe_tickets(self.raw.till_tickets, self.raw.till_tickets.count())

    @cached_property
    def cutoff(self):
        return silver.booking_cutoff(self.raw.till_tickets)

    @cached_property
    def bookings(self) -> DataFrame:
        return silver.silver_bookings(self.raw.bookings, self.cutoff)

    @cached_property
    def bookings_all(self) -> DataFrame:
        return silver.silver_bookings(self.raw.bookings, apply_cutoff=False)

    @cached_property
    def weather(self) -> DataFrame:
        return weather.weather_daily(self.raw.weather_lines)

    @cached_property
    def tips(self) -> DataFrame:
        return silver.silver_tips(self.raw.tip_lines)

    @cached_property
    def sales(self) -> DataFrame:
        return silver.silver_sales(self.raw.article_sales)

    @cached_property
    def daily(self) -> DataFrame:
        return gold.daily_revenue(self.tickets)

    @cached_property
    def ticket_days(self) -> DataFrame:
        return self.tickets.select("venue_id", F.col("ticket_date").alias("date")).distinct()

    @cached_property
    def master(self) -> DataFrame:
        return gold.daily_master(self.tickets, self.bookings, self.weather, self.raw.holidays, self.raw.local_events)

    @cached_property
    def periods(self) -> DataFrame:
        return calendar.sales_periods(self.raw.article_sales)

    @cached_property
    def unified(self) -> DataFrame:
        return reviews.unify_reviews(self.raw.reviews)

    @cached_property
    def aspects(self) -> DataFrame:
        return reviews.aspect_sentiment(self.unified, self.raw.catalog_articles)
