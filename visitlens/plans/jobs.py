"""Scheduled jobs that save tables: segments, enriched bookings, ingest,
dashboard datasets and the refresh of one term.

Every job writes through the session catalog with ``overwrite`` semantics (or
dynamic partition overwrite for a single term), so a rerun replaces its output
instead of failing or appending duplicates. Reading a saved table back cuts
the lineage: later steps restart from the files if an executor is lost.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.operators import engagement, history, merging, repair, retention, usage
from visitlens.operators.prefix import kept_by_month
from visitlens.plans import dashboards
from visitlens.schema import STUDY_SERVICE, VISIT_COLUMNS
from visitlens.sources import exports
from visitlens.sources.tables import materialize, read_partition, read_table, replace_partition

SEGMENTS_TABLE = "segments"
ENRICHED_TABLE = "enriched"
HISTORY_TABLE = "visit_history"
VISIT_LOG_TABLE = "visit_log"
QUARANTINE_TABLE = "visit_line_quarantine"
REPAIRED_TABLE = "repaired_visits"
MERGED_TABLE = "merged_visit_log"
STANDING_TABLE = "student_history"


def build_segments_table(
    visits: DataFrame, table: str = SEGMENTS_TABLE, study_service: str = STUDY_SERVICE
) -> DataFrame:
    """Save the engagement segments as a table, partitioned by term; rerun replaces it."""
    return materialize(engagement.engagement_segments(visits, study_service), table, partition_by="term").select(
        "term", "student_id", "segment"
    )


# What the two saved tables hold, as plain SQL over ``visits`` and ``bookings``.
BUILD_SEGMENTS_TABLE_SQL = f"SELECT term, student_id, segment FROM ({engagement.ENGAGEMENT_SEGMENTS_SQL})"
BUILD_ENRICHED_BOOKINGS_SQL = engagement.ENRICH_WITH_SEGMENTS_SQL


def build_enriched_bookings(
    spark: SparkSession,
    bookings: DataFrame,
    segments_table: str = SEGMENTS_TABLE,
    table: str = ENRICHED_TABLE,
) -> DataFrame:
    """Tag bookings with the saved segments and save the result; rerun replaces it."""
    segments = read_table(spark, segments_table)
    enriched = engagement.enrich_with_segments(bookings, segments)
    return materialize(enriched, table, partition_by="term").select(*enriched.columns)


def build_repaired_visits(visits: DataFrame, table: str = REPAIRED_TABLE) -> DataFrame:
    """Save the repaired visit log as a table for later analyses; rerun replaces it."""
    return materialize(repair.repaired_visits(visits), table)


def build_merged_visit_log(visits: DataFrame, bookings: DataFrame, table: str = MERGED_TABLE) -> DataFrame:
    """Save one record per visit of both logs as a table; rerun replaces it."""
    return materialize(merging.merged_visit_log(visits, bookings), table)


def build_student_history(visits: DataFrame, table: str = STANDING_TABLE) -> DataFrame:
    """Save each student's standings with their dates as a table, partitioned by term; rerun replaces it."""
    return materialize(history.student_history(visits), table, partition_by="term")


def ingest_exports(
    spark: SparkSession,
    lines: DataFrame,
    table: str = VISIT_LOG_TABLE,
    quarantine: str = QUARANTINE_TABLE,
    only_new: bool = False,
) -> DataFrame:
    """Load export lines into the visit log (partitioned by term) and quarantine rejects.

    By default the whole log is rebuilt from all lines, which replaces the
    table, so a rerun adds no duplicates. With ``only_new`` the job appends
    just the lines whose ``line_id`` is not in the table yet (a nightly
    increment); re-sends are still judged against every loaded line.
    """
    rows = exports.ingest_visit_exports(lines)
    rejects = exports.visit_line_rejects(lines)
    catalog = spark.catalog
    if only_new and catalog.tableExists(table):
        loaded = spark.table(table).select("line_id")
        fresh = rows.join(loaded, on="line_id", how="left_anti").checkpoint(eager=True)
        materialize(fresh, table, mode="append", partition_by="term")
        known = spark.table(quarantine).select("line_id") if catalog.tableExists(quarantine) else None
        new_rejects = rejects if known is None else rejects.join(known, on="line_id", how="left_anti")
        materialize(new_rejects.checkpoint(eager=True), quarantine, mode="append")
    else:
        materialize(rows, table, partition_by="term")
        materialize(rejects, quarantine)
    return spark.table(table).select(*exports.INGEST_COLUMNS)


def quarantine_rejects(lines: DataFrame, table: str = QUARANTINE_TABLE) -> DataFrame:
    """Save the rejected lines of an export, with the reason, as a table; rerun replaces it."""
    return materialize(exports.visit_line_rejects(lines), table)


Builder = Callable[[DataFrame, DataFrame], DataFrame]

# Saved outputs, as builders over (visits, bookings). A row of these depends on
# rows of its own term alone, so they are partitioned by term.
TERM_DATASETS: dict[str, Builder] = {
    "dash_duration_by_band": lambda v, b: dashboards.duration_by_band(retention.visit_sequence(v)),
    "dash_cohort_sizes": lambda v, b: dashboards.cohort_sizes(retention.retention_cohorts(v)),
    "dash_outreach_list": lambda v, b: dashboards.outreach_list(v),
    "dash_breadth_distribution": lambda v, b: dashboards.breadth_distribution(usage.cross_service_usage(v)),
    "dash_segment_shares": lambda v, b: dashboards.segment_shares(engagement.engagement_segments(v)),
    "dash_tutoring_delay": lambda v, b: dashboards.tutoring_delay(
        engagement.first_tutoring_visit(engagement.enrich_with_segments(b, engagement.engagement_segments(v)))
    ),
    "dash_multi_subject_students": lambda v, b: dashboards.multi_subject_students(usage.cross_subject_usage(v)),
}
TERM_OUTPUTS: dict[str, Builder] = {
    SEGMENTS_TABLE: lambda v, b: engagement.engagement_segments(v),
    ENRICHED_TABLE: lambda v, b: engagement.enrich_with_segments(b, engagement.engagement_segments(v)),
    "retention_cohorts": lambda v, b: retention.retention_cohorts(v),
    "visit_sequence": lambda v, b: retention.visit_sequence(v),
    "cross_service_usage": lambda v, b: usage.cross_service_usage(v),
    "cross_subject_usage": lambda v, b: usage.cross_subject_usage(v),
    **TERM_DATASETS,
}

# Outputs that span terms (totals, a peak or gaps across terms) are always computed whole.
WHOLE_DATASETS: dict[str, Builder] = {
    "dash_usage_hierarchy": lambda v, b: dashboards.usage_hierarchy(usage.service_active_days(v)),
    "dash_return_gaps": lambda v, b: retention.return_gaps(v),
}
WHOLE_OUTPUTS: dict[str, Builder] = {
    "course_retention": lambda v, b: retention.course_retention(v),
    **WHOLE_DATASETS,
}


# Outputs that count every row of the log, repeated ones too. The others count
# distinct visits or only ask whether there is one, so they can share a log without repeats.
COUNT_REPEATS = {"cross_service_usage", "cross_subject_usage", "dash_breadth_distribution", "dash_multi_subject_students"}


def _built(name: str, visits: DataFrame, once: DataFrame, bookings: DataFrame) -> DataFrame:
    """An output from the whole log or, if repeated rows don't matter to it, from its distinct visits."""
    build = {**TERM_OUTPUTS, **WHOLE_OUTPUTS}[name]
    return build(visits if name in COUNT_REPEATS else once, bookings)


def _row_counts(saved: dict[str, DataFrame], label: str) -> DataFrame:
    counts = [rows.agg(F.lit(name).alias(label), F.count(F.lit(1)).alias("rows")) for name, rows in saved.items()]
    return reduce(DataFrame.unionByName, counts)


def write_dashboard_datasets(visits: DataFrame, bookings: DataFrame, prefix: str = "") -> DataFrame:
    """Write every dashboard dataset as a table and return rows per dataset.

    The log is reduced to distinct visits once, for all datasets that count those.
    """
    with kept_by_month(visits) as once:
        saved = {
            name: materialize(_built(name, visits, once, bookings), prefix + name, partition_by="term")
            for name in TERM_DATASETS
        }
        saved |= {name: materialize(_built(name, visits, once, bookings), prefix + name) for name in WHOLE_DATASETS}
    return _row_counts(saved, "dataset")


def save_missing_outputs(visits: DataFrame, bookings: DataFrame, prefix: str = "") -> None:
    """Save the visit history and every output of it that is not saved yet."""
    spark = visits.sparkSession
    if not spark.catalog.tableExists(prefix + HISTORY_TABLE):
        materialize(visits.select(*VISIT_COLUMNS), prefix + HISTORY_TABLE, partition_by="term")
    history = spark.table(prefix + HISTORY_TABLE).select(*VISIT_COLUMNS)
    with kept_by_month(history) as once:
        for name in {**TERM_OUTPUTS, **WHOLE_OUTPUTS}:
            if not spark.catalog.tableExists(prefix + name):
                partition_by = "term" if name in TERM_OUTPUTS else None
                materialize(_built(name, history, once, bookings), prefix + name, partition_by=partition_by)


def refresh_term(
    spark: SparkSession, corrected: DataFrame, term: str, bookings: DataFrame, prefix: str = ""
) -> DataFrame:
    """Replace one term's visits with a corrected export and refresh every saved output.

    The term's partition of the visit history and of each per-term output is
    replaced; other terms are neither read nor written there. Outputs that span
    terms are computed from the whole history. Returns rows per refreshed
    output: those of the term, or all rows of outputs that span terms.
    """
    replace_partition(corrected.select(*VISIT_COLUMNS), prefix + HISTORY_TABLE, "term", term)
    term_visits = read_partition(spark, prefix + HISTORY_TABLE, "term", term)
    term_bookings = bookings.where(F.col("term") == term)
    saved = {}
    with kept_by_month(term_visits) as once:
        for name in TERM_OUTPUTS:
            replace_partition(_built(name, term_visits, once, term_bookings), prefix + name, "term", term)
            saved[name] = read_partition(spark, prefix + name, "term", term)
    history = spark.table(prefix + HISTORY_TABLE).select(*VISIT_COLUMNS)
    with kept_by_month(history) as once:
        for name in WHOLE_OUTPUTS:
            saved[name] = materialize(_built(name, history, once, bookings), prefix + name)
    return _row_counts(saved, "output").select(F.lit(term).alias("term"), "output", "rows")
