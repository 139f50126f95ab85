"""One job per result table: read a data folder, build the plan, return the DataFrame.

Jobs only wire tables to operators; the computation lives in ``operators``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import baskets, calendar, evaluation, features, gold, panel, quality, retrieval, reviews, silver, stats
from ..sources import invoices, weather
from ..sources.tables import DATE_COLUMN, REQUIRED
from ..session import layer_dir
from .context import Context
from .layers import merge_by_key, write_bronze, write_table


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of every raw table read with its declared schema."""
    c = Context(spark, data_dir)
    names = ["till_tickets", "tip_lines", "article_sales", "bookings", "booking_changes", "local_events",
             "weather_lines", "invoice_words", "reviews", "assistant_answers", "catalog_articles", "holidays"]
    tables = {n: getattr(c.raw, n) for n in names}
    write_bronze(spark, tables, REQUIRED, f"{layer_dir(spark, data_dir)}/bronze")
    return quality.bronze_audit(tables, REQUIRED, DATE_COLUMN)


def silver_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_table(spark, silver.silver_tickets(Context(spark, data_dir).raw.till_tickets), "silver_tickets", layer_dir(spark, data_dir))


def silver_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_table(spark, silver.silver_tips(Context(spark, data_dir).raw.tip_lines), "silver_tips", layer_dir(spark, data_dir))


def silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_table(spark, Context(spark, data_dir).sales, "silver_sales", layer_dir(spark, data_dir))


def silver_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Context(spark, data_dir).bookings.select(*silver.SILVER_BOOKING_COLUMNS)
    return write_table(spark, b, "silver_bookings", layer_dir(spark, data_dir))


def weather_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    folder = layer_dir(spark, data_dir)
    write_table(spark, weather.weather_errors(c.raw.weather_lines), "skipped_files", folder)
    return write_table(spark, c.weather, "weather_daily", folder)


def weather_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_table(spark, weather.weather_hourly(Context(spark, data_dir).raw.weather_lines), "weather_hourly", layer_dir(spark, data_dir))


def silver_calendars(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return write_table(spark, silver.silver_calendars(c.raw.local_events, c.raw.holidays), "silver_calendars", layer_dir(spark, data_dir))


def booking_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest valid state per booking, merged into the bookings table by booking_id; rejections written."""
    state, rejected = silver.booking_state(Context(spark, data_dir).raw.booking_changes, return_rejected=True)
    folder = layer_dir(spark, data_dir)
    write_table(spark, rejected, "rejected_changes", folder)
    return merge_by_key(spark, state, "bookings", folder, "booking_id")


def invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_table(spark, invoices.invoice_lines(Context(spark, data_dir).raw.invoice_words).drop("venue_id"),
                       "invoice_lines", layer_dir(spark, data_dir))


def invoice_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return invoices.invoice_headers(invoices.invoice_lines(Context(spark, data_dir).raw.invoice_words))


def invoice_items(spark: SparkSession, data_dir: str) -> DataFrame:
    items = invoices.invoice_items(invoices.invoice_lines(Context(spark, data_dir).raw.invoice_words))
    return write_table(spark, items, "invoice_items", layer_dir(spark, data_dir))


def invoice_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    rec = invoices.invoice_reconcile(invoices.invoice_lines(Context(spark, data_dir).raw.invoice_words))
    folder = layer_dir(spark, data_dir)
    out = write_table(spark, rec, "invoice_headers", folder)
    write_table(spark, invoices.invoice_errors(out), "invoice_errors", folder)
    return out


def audit_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    r = Context(spark, data_dir).raw
    return quality.audit_tables({
        "till_tickets": (r.till_tickets, "ticket_date"), "bookings": (r.bookings, "reservation_date"),
        "article_sales": (r.article_sales, "report_start"), "tip_lines": (r.tip_lines, "report_start"),
        "reviews": (r.reviews, "review_date")})


def prune_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.prune_columns(Context(spark, data_dir).raw.bookings)


def missing_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.missing_pattern(Context(spark, data_dir).raw.bookings)


def frequency_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.frequency_profile(Context(spark, data_dir).raw.bookings)


def robust_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.robust_outliers(Context(spark, data_dir).tickets)


def merge_category_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    r = Context(spark, data_dir).raw
    parts = []
    for df in (r.article_sales, r.catalog_articles):
        for col in ("article_name", "department_name"):
            parts.append(df.select(F.lit(col).alias("column_name"), F.col(col).alias("value")))
    return quality.merge_category_variants(evaluation.union_all(parts))


def detect_closed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.detect_closed_days(Context(spark, data_dir).tickets)


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    r = Context(spark, data_dir).raw
    return quality.orphan_keys(r.article_sales, r.catalog_articles, r.tip_lines, r.till_tickets)


def context_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return calendar.context_coverage(c.ticket_days, c.raw.bookings, c.weather, c.raw.holidays)


def daily_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.daily_events(Context(spark, data_dir).raw.local_events)


def holiday_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return calendar.holiday_adjacency(c.ticket_days, c.raw.holidays)


def events_on_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    req = c.raw.bookings.select("venue_id", F.col("reservation_date").alias("date"))
    return calendar.events_on_dates(req, c.raw.local_events)


def daily_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold daily table, checked for unique (venue_id, date) and written partitioned by venue."""
    m = gold.assert_unique(Context(spark, data_dir).master, ["venue_id", "date"])
    return write_table(spark, m, "gold_daily", layer_dir(spark, data_dir), partition_by=["venue_id"])


def period_exogenous(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return gold.period_exogenous(c.periods, c.master)


def period_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return calendar.period_calendar(c.periods, c.raw.holidays, c.raw.local_events)


def resolve_department(spark: SparkSession, data_dir: str) -> DataFrame:
    r = panel.resolve_department(Context(spark, data_dir).sales)
    return r.select("venue_id", "report_start", "article_code", "units", "amount", "department_code",
                    "department_name", "was_suggestion")


def panel_zero_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return panel.panel_zero_filled(c.sales, c.periods).drop("report_end")


def panel_sparse(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return panel.panel_sparse(c.sales, c.periods).drop("report_start", "report_end")


def tips_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return gold.tips_by_weekday(c.tips, c.tickets)


def climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Context(spark, data_dir).weather
    return calendar.climatology(w, calendar.climatology_targets(w))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return Context(spark, data_dir).daily


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.seasonal_profile(Context(spark, data_dir).daily)


def booking_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.booking_mix(Context(spark, data_dir).bookings)


def monthly_loss_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.monthly_loss_rates(Context(spark, data_dir).bookings)


def lead_time_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.lead_time_stats(Context(spark, data_dir).bookings)


def advance_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.advance_bookings(silver.dedupe_bookings(Context(spark, data_dir).raw.bookings))


def department_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.department_mix(panel.resolve_department(Context(spark, data_dir).sales))


def tip_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.tip_ratio(Context(spark, data_dir).tips)


def binned_response(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.binned_response(Context(spark, data_dir).master)


def resample_series(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return gold.resample_series(c.tickets, silver.dedupe_bookings(c.raw.bookings))


def distribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.distribution_summary(Context(spark, data_dir).tickets)


def period_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.period_audit(Context(spark, data_dir).raw.article_sales)


def article_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return panel.article_profile(c.sales, c.periods)


def price_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.price_stability(Context(spark, data_dir).sales)


def select_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return panel.select_articles(c.sales, c.periods)


def article_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles kept for forecasting, and the sales they cover, at several activity thresholds."""
    c = Context(spark, data_dir)
    return panel.article_threshold_sweep(c.sales, c.periods)


def _zero_panel(c: Context) -> DataFrame:
    return panel.panel_zero_filled(c.sales, c.periods)


def _covers(c: Context) -> DataFrame:
    return panel.period_covers(c.periods, c.bookings)


def occupancy_proxy(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return panel.occupancy_proxy(_zero_panel(c), _covers(c))


def target_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.target_profile(_zero_panel(Context(spark, data_dir)))


def within_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return panel.within_correlation(_zero_panel(c), _covers(c))


MASTER_FEATURES = ["n_completed", "covers_completed", "no_show_rate", "cancel_rate", "temperature_mean",
                   "precipitation_mm", "sunshine_h", "event_intensity"]


def correlation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.correlation_ranking(Context(spark, data_dir).master, MASTER_FEATURES)


def collinear_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.collinear_pairs(Context(spark, data_dir).master, MASTER_FEATURES + ["revenue", "n_tickets", "avg_ticket"])


def _noshow_rows(c: Context) -> DataFrame:
    b = c.bookings.filter(F.col("status_group").isin("completada", "no_show"))
    return b.withColumn("label", (F.col("status_group") == "no_show").cast("int"))


def cramers_v(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.cramers_v(_noshow_rows(Context(spark, data_dir)), ["shift", "origin", "zone", "reservation_type"],
                           ["people", "lead_hours"])


def best_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each numeric daily feature, the transform most correlated with revenue."""
    return stats.best_transform(Context(spark, data_dir).master, MASTER_FEATURES + ["n_tickets", "avg_ticket"])


def rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _noshow_rows(Context(spark, data_dir)).filter(~F.col("is_walk_in"))
    return stats.rate_by_segment(rows)


def composition_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.composition_noise(Context(spark, data_dir).daily)


def report_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.report_gaps(Context(spark, data_dir).raw.till_tickets)


def missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return calendar.missing_days(c.ticket_days, c.raw.holidays)


def revenue_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.revenue_history_features(Context(spark, data_dir).daily)


def centered_average(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return panel.centered_average(c.daily, _zero_panel(c))


def lagged_ewma(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.lagged_ewma(_zero_panel(Context(spark, data_dir)))


def _sparse(c: Context) -> DataFrame:
    return panel.panel_sparse(c.sales, c.periods)


def panel_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.panel_history(_sparse(Context(spark, data_dir)))


def fill_forward_backward(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.fill_forward_backward(_zero_panel(Context(spark, data_dir)))


def pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.pareto(Context(spark, data_dir).sales)


def same_slot_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.same_slot_count(Context(spark, data_dir).bookings)


def revenue_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue feature table: calendar, holidays, events, weather, advance bookings and history."""
    c = Context(spark, data_dir)
    return features.revenue_features(c.master, c.weather, c.raw.holidays, silver.dedupe_bookings(c.raw.bookings))


def ticket_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily average-ticket feature table with ticket, revenue, count and median history."""
    c = Context(spark, data_dir)
    return features.ticket_features(c.master, c.weather, c.raw.holidays, silver.dedupe_bookings(c.raw.bookings))


def explain_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.explain_drivers(Context(spark, data_dir).master)


def temporal_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.temporal_holdout(Context(spark, data_dir).master)


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.expanding_folds(Context(spark, data_dir).periods)


def daily_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Context(spark, data_dir).master
    return evaluation.daily_baselines(m, evaluation.temporal_holdout(m))


def _backtest(c: Context) -> DataFrame:
    return evaluation.dish_demand_backtest(_sparse(c), panel.expanding_folds(c.periods))


def dish_demand_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest predictions, written with their pooled metrics per model."""
    folder = layer_dir(spark, data_dir)
    preds = write_table(spark, _backtest(Context(spark, data_dir)), "backtest_predictions", folder)
    write_table(spark, evaluation.demand_metrics(preds), "backtest_metrics", folder)
    return preds


def next_period_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.next_period_forecast(_sparse(Context(spark, data_dir)))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.regression_metrics(daily_baselines(spark, data_dir))


def demand_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.demand_metrics(_backtest(Context(spark, data_dir)))


def error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.error_breakdown(_backtest(Context(spark, data_dir)))


def error_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.error_concentration(_backtest(Context(spark, data_dir)))


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.model_leaderboard(demand_metrics(spark, data_dir))


def _noshow_universe(c: Context) -> DataFrame:
    rows = _noshow_rows(c).filter(~F.col("is_walk_in")).withColumn("reservation_date", F.to_date("service_ts"))
    return rows


def _baseline_scores(c: Context) -> DataFrame:
    return evaluation.classifier_baselines(evaluation.noshow_split(_noshow_universe(c)))


def classifier_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _baseline_scores(Context(spark, data_dir))


def roc_and_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _baseline_scores(Context(spark, data_dir)).filter(F.col("model") == "channel_rate")
    return evaluation.roc_and_cutoff(s)


def pr_curve_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.pr_curve_threshold(_baseline_scores(Context(spark, data_dir)))


def top_risk_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    s = _baseline_scores(c).filter(F.col("model") == "channel_rate")
    return evaluation.top_risk_segment(s, c.bookings)


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.top_categories(Context(spark, data_dir).raw.article_sales)


def impute_values(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return quality.impute_values(c.weather, silver.dedupe_bookings(c.raw.bookings))


def compare_key_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    r = Context(spark, data_dir).raw
    return quality.compare_key_sets(r.catalog_articles, r.article_sales)


def day_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.day_lookups(silver.booking_state(Context(spark, data_dir).raw.booking_changes))


def unify_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unified reviews, written with the list of removed duplicates."""
    kept, dups = reviews.unify_reviews(Context(spark, data_dir).raw.reviews, return_duplicates=True)
    folder = layer_dir(spark, data_dir)
    write_table(spark, dups.select(*reviews.UNIFIED_COLUMNS), "removed_duplicates", folder)
    return write_table(spark, kept.select(*reviews.UNIFIED_COLUMNS), "reviews_unified", folder)


def canonical_dishes(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return reviews.canonical_dishes(c.unified, c.raw.catalog_articles)


def match_menu(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return reviews.match_menu(reviews.canonical_dishes(c.unified, c.raw.catalog_articles), c.raw.catalog_articles)


def tag_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.tag_entities(Context(spark, data_dir).unified)


def clause_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.clause_sentiment(Context(spark, data_dir).unified)


def aspect_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_table(spark, Context(spark, data_dir).aspects, "aspect_mentions", layer_dir(spark, data_dir))


def label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return reviews.label_agreement(c.aspects, c.unified)


def menu_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.menu_quadrants(Context(spark, data_dir).aspects)


def complaint_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.complaint_drivers(Context(spark, data_dir).aspects)


def staff_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.staff_kpis(Context(spark, data_dir).aspects)


def review_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.review_kpis(Context(spark, data_dir).unified)


def review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return reviews.review_summary(c.unified, c.aspects)


def quality_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.quality_drop(Context(spark, data_dir).aspects)


def unanswered_critical(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.unanswered_critical(Context(spark, data_dir).unified)


def fix_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.fix_impact(Context(spark, data_dir).aspects)


def share_of_voice(spark: SparkSession, data_dir: str) -> DataFrame:
    r = Context(spark, data_dir).raw
    return reviews.share_of_voice(r.assistant_answers, r.bookings)


def positioning_score(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return reviews.positioning_score(c.raw.assistant_answers, c.raw.bookings, c.aspects)


def review_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    return retrieval.review_chunks(Context(spark, data_dir).unified)


def tfidf_index(spark: SparkSession, data_dir: str) -> DataFrame:
    postings, idf = retrieval.tfidf_index(retrieval.review_chunks(Context(spark, data_dir).unified))
    folder = layer_dir(spark, data_dir)
    write_table(spark, idf, "tfidf_terms", folder)
    return write_table(spark, postings, "tfidf_postings", folder)


def tfidf_search(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    postings, idf = retrieval.tfidf_index(retrieval.review_chunks(c.unified))
    q = c.raw.assistant_answers.select("prompt_id", "prompt_text").distinct()
    return retrieval.tfidf_search(q, postings, idf)


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.approx_ticket_quantiles(Context(spark, data_dir).tickets)


def approx_distinct_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.approx_distinct_documents(Context(spark, data_dir).raw.till_tickets)


def noshow_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return quality.noshow_universe(c.raw.bookings, silver.dedupe_bookings(c.raw.bookings), c.bookings)


def flag_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.flag_outliers(Context(spark, data_dir).master)


def calendar_weather_features(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return calendar.calendar_weather_features(c.master, c.weather)


def assign_period(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    req = c.raw.bookings.select("venue_id", F.col("reservation_date").alias("date"))
    return calendar.assign_period(req, c.raw.article_sales)


def venue_weekly_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return gold.venue_weekly_digest(c.tickets, c.bookings, c.tips, c.unified)




def context_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean revenue by holiday and event class, overall and within each weekday."""
    return gold.context_effects(Context(spark, data_dir).master)


def daily_booking_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings and covers per status group for each venue and day, zero-filled."""
    return gold.daily_booking_pivot(Context(spark, data_dir).bookings)


def silver_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean row per invoice: header fields, tax block, total, payments, card flag and the item check."""
    lines = invoices.invoice_lines(Context(spark, data_dir).raw.invoice_words)
    h = invoices.invoice_headers(lines)
    r = invoices.invoice_reconcile(lines)
    j = h.join(r, "document_name", "left")
    return j.select("document_name", "venue_id", "invoice_no", "invoice_date", F.trim("invoice_time").alias("invoice_time"),
                    "business_name", "tax_id", "phone", "table_no", "base", "vat", "total", "cash", "card",
                    F.coalesce(F.col("card") > 0, F.lit(False)).alias("paid_by_card"), "items_sum", "n_items",
                    "difference", "balanced")


def invoice_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices whose total is missing, has no priced items, or differs from the sum of the items."""
    lines = invoices.invoice_lines(Context(spark, data_dir).raw.invoice_words)
    return invoices.invoice_errors(invoices.invoice_reconcile(lines))


def till_sales_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article sales reports whose amounts differ from the till show missing exports or late corrections."""
    c = Context(spark, data_dir)
    return gold.reconcile_sales(c.sales, c.tickets)


def dish_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dishes ordered together on invoices, for menus and suggestions."""
    return baskets.dish_pairs(invoice_items(spark, data_dir))
