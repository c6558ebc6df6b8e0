"""Runnable jobs: each reads the tables it needs from a source folder and
returns the result DataFrame, lazily.

``source_dir`` holds one Parquet table per name (``visits.parquet``,
``bookings.parquet``, ``visit_lines.parquet``, ``terms.parquet``). The
parameters that the analyses take (the study-room service, the tutoring kind)
keep their documented defaults here.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.operators import (
    approx,
    calendar,
    catalog,
    courses,
    matching,
    models,
    profiles,
    publishing,
    quality,
    shifts,
    spans,
    staffing,
    visits as visit_ops,
)
from visitlens.plans import jobs, presentation
from visitlens.session import ensure_checkpoint_dir
from visitlens.sources.tables import load_bookings, load_terms, load_visit_lines, load_visits, table_path
from visitlens.streaming import feed, no_shows


def distinct_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    return visit_ops.distinct_visits_with_copies(load_visits(spark, source_dir))


def distinct_visit_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return visit_ops.distinct_visit_days(load_visits(spark, source_dir))


def duplicate_visit_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return visit_ops.duplicate_visit_report(load_visits(spark, source_dir))


def term_over_term_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return calendar.term_over_term_retention(load_visits(spark, source_dir), load_terms(spark, source_dir))


def new_vs_returning(spark: SparkSession, source_dir: str) -> DataFrame:
    return calendar.new_vs_returning(load_visits(spark, source_dir), load_terms(spark, source_dir))


def term_calendar_conformance(spark: SparkSession, source_dir: str) -> DataFrame:
    return calendar.term_calendar_conformance(load_visits(spark, source_dir), load_terms(spark, source_dir))


def weekly_usage_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return calendar.weekly_usage_trend(load_visits(spark, source_dir))


def weekday_hour_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return calendar.weekday_hour_load(load_visits(spark, source_dir))


def busiest_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return calendar.busiest_days(load_visits(spark, source_dir))


def top_courses_per_term(spark: SparkSession, source_dir: str) -> DataFrame:
    return courses.top_courses_per_term(load_visits(spark, source_dir))


def course_cohort_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return courses.course_cohort_matrix(load_visits(spark, source_dir))


def course_communities(spark: SparkSession, source_dir: str) -> DataFrame:
    return courses.course_communities(load_visits(spark, source_dir))


def course_catalog_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return courses.course_catalog_conflicts(load_visits(spark, source_dir), load_bookings(spark, source_dir))


def visit_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.visit_quality_report(load_visits(spark, source_dir))


def normalized_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.normalized_visits(load_visits(spark, source_dir))


def booking_visit_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.booking_visit_reconciliation(load_visits(spark, source_dir), load_bookings(spark, source_dir))


def student_term_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.student_term_profile(load_visits(spark, source_dir))


def service_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.service_transitions(load_visits(spark, source_dir))


def approx_students_per_week(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_students_per_week(load_visits(spark, source_dir))


def approx_visit_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_visit_quantiles(load_visits(spark, source_dir))


def approx_top_courses(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_top_courses(load_visits(spark, source_dir))


def stratified_audit_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.stratified_audit_sample(load_visits(spark, source_dir))


def ingest_visit_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the export lines into the visit log, quarantine rejects, return the log's rows."""
    return jobs.ingest_exports(spark, load_visit_lines(spark, source_dir))


def visit_line_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Save rejected export lines to the quarantine table and return them."""
    return jobs.quarantine_rejects(load_visit_lines(spark, source_dir))


def _source_id(source_dir: str) -> str:
    return hashlib.sha256(source_dir.encode()).hexdigest()[:16]


def _feed_dir(spark: SparkSession, source_dir: str, name: str) -> str:
    """A feed's folder of this application and source, below the session's checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark)}/{spark.sparkContext.applicationId}/{name}-{_source_id(source_dir)}"


def follow_exports(spark: SparkSession, source_dir: str, feed_dir: str | None = None) -> str:
    """Stream the export lines that have arrived since the last run; return the feed's folder.

    ``feed_dir`` keeps the feed's tables and checkpoint: a run with the folder of
    an earlier run goes on where that one stopped. The default is a folder of
    this application and source, below the session's checkpoint folder.
    """
    feed_dir = feed_dir or _feed_dir(spark, source_dir, "exports")
    # A pattern, since Spark streams a table that is a single file only through one.
    lines = table_path(source_dir, "{visit_lines}")
    feed.follow_exports(spark, lines, feed_dir).awaitTermination()
    return feed_dir


def streaming_daily_service_counts(spark: SparkSession, source_dir: str, feed_dir: str | None = None) -> DataFrame:
    """Visits per day and service from the feed; later lines than a week do not count."""
    return feed.day_counts(spark, follow_exports(spark, source_dir, feed_dir))


def streaming_segments(spark: SparkSession, source_dir: str, feed_dir: str | None = None) -> DataFrame:
    """The engagement segments that the feed keeps current."""
    return feed.segments(spark, follow_exports(spark, source_dir, feed_dir))


def streaming_late_lines(spark: SparkSession, source_dir: str, feed_dir: str | None = None) -> DataFrame:
    """Lines of the feed that arrived more than a week after their visit."""
    return feed.feed_table(spark, follow_exports(spark, source_dir, feed_dir), "late")


def streaming_replay_dedup(spark: SparkSession, source_dir: str, feed_dir: str | None = None) -> DataFrame:
    """Lines of the feed that repeat a line of an earlier file."""
    return feed.feed_table(spark, follow_exports(spark, source_dir, feed_dir), "resends")


def streaming_active_students(spark: SparkSession, source_dir: str, feed_dir: str | None = None) -> DataFrame:
    """Lines and first-time students per export file of the feed."""
    return feed.active_students(spark, follow_exports(spark, source_dir, feed_dir))


def streaming_no_shows(spark: SparkSession, source_dir: str, feed_dir: str | None = None) -> DataFrame:
    """Missed tutoring appointments, from the streamed bookings and export lines, with every day closed.

    ``feed_dir`` works as in :func:`follow_exports`.
    """
    feed_dir = feed_dir or _feed_dir(spark, source_dir, "no-shows")
    no_shows.follow_bookings(spark, table_path(source_dir, "{bookings}"), feed_dir).awaitTermination()
    no_shows.follow_attendance(spark, table_path(source_dir, "{visit_lines}"), feed_dir).awaitTermination()
    return no_shows.final_no_shows(spark, feed_dir)


def build_segments_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Save the segments table (replacing it) and return its rows."""
    return jobs.build_segments_table(load_visits(spark, source_dir))


def build_enriched_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Save segments, then enriched bookings read against the saved segments."""
    jobs.build_segments_table(load_visits(spark, source_dir))
    return jobs.build_enriched_bookings(spark, load_bookings(spark, source_dir))


def build_repaired_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Save the visit log with one spelling per value and full check-in times; return its rows."""
    return jobs.build_repaired_visits(load_visits(spark, source_dir))


def build_merged_visit_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Save one record per visit of the visit log and the bookings; return the records."""
    return jobs.build_merged_visit_log(load_visits(spark, source_dir), load_bookings(spark, source_dir))


def build_student_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Save which segment and usage band each student had on which dates; return the periods."""
    return jobs.build_student_history(load_visits(spark, source_dir))


def similar_course_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalog.similar_course_titles(load_visits(spark, source_dir), load_bookings(spark, source_dir))


def frequent_course_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalog.frequent_course_sets(load_visits(spark, source_dir))


def matched_return_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    return matching.matched_return_rates(load_visits(spark, source_dir), load_terms(spark, source_dir))


def students_by_week_span(spark: SparkSession, source_dir: str) -> DataFrame:
    return spans.students_by_week_span(load_visits(spark, source_dir), load_terms(spark, source_dir))


def staffing_needs(spark: SparkSession, source_dir: str) -> DataFrame:
    return staffing.staffing_needs(load_visits(spark, source_dir), load_terms(spark, source_dir))


def dashboard_datasets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every dashboard dataset in one run; rows per dataset."""
    return jobs.write_dashboard_datasets(load_visits(spark, source_dir), load_bookings(spark, source_dir))


def usage_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.usage_clusters(load_visits(spark, source_dir))


def return_next_term_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.return_next_term_model(load_visits(spark, source_dir), "Fall 2021", "Spring 2022")


def weekly_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.weekly_demand_forecast(load_visits(spark, source_dir), load_terms(spark, source_dir))


def booking_no_show_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    reconciled = quality.booking_visit_reconciliation(load_visits(spark, source_dir), load_bookings(spark, source_dir))
    return quality.no_show_rates(reconciled, load_terms(spark, source_dir))


def ordered_dashboard_datasets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Save eight dashboard datasets in chart order; every row's position and sort columns."""
    return presentation.ordered_datasets(load_visits(spark, source_dir), load_bookings(spark, source_dir))


def publishable_usage_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return publishing.publishable_usage_counts(load_visits(spark, source_dir))


def tutoring_return_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    return calendar.tutoring_return_curve(load_visits(spark, source_dir), load_terms(spark, source_dir))


def demand_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    return shifts.demand_shifts(load_visits(spark, source_dir), load_terms(spark, source_dir))


def course_centrality(spark: SparkSession, source_dir: str) -> DataFrame:
    return courses.course_centrality(load_visits(spark, source_dir))


def private_usage_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return publishing.private_usage_counts(load_visits(spark, source_dir))
