"""Table-saving jobs: reruns replace their output and a term refresh equals a full recompute."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tests.compare import data_dir
from visitlens.plans import jobs
from visitlens.schema import VISIT_COLUMNS
from visitlens.sources.tables import load_bookings, load_visits

DATASETS = {**jobs.TERM_DATASETS, **jobs.WHOLE_DATASETS}


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def _rounded(df):
    """Rows with floats rounded, since sums over other partitions differ in the last digits."""
    return Counter(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_dashboard_datasets_match_their_builders(spark):
    source = data_dir("sf0.001")
    visits, bookings = load_visits(spark, source), load_bookings(spark, source)
    counts = {r.dataset: r.rows for r in jobs.write_dashboard_datasets(visits, bookings, prefix="t_").collect()}
    assert set(counts) == set(DATASETS)
    for name, build in DATASETS.items():
        expected = build(visits, bookings)
        saved = spark.table("t_" + name).select(*expected.columns)
        assert counts[name] == saved.count()
        assert _rounded(saved) == _rounded(expected)


def test_refresh_one_term_equals_full_recompute(spark):
    source = data_dir("sf0.001")
    bookings = load_bookings(spark, source)
    # Some students' terms are emptied for the test: the empty text must stay apart from NULL.
    term_name = F.when(F.col("student_id") % 50 == 0, "").otherwise(F.col("term"))
    visits = load_visits(spark, source).withColumn("term", term_name)
    jobs.save_missing_outputs(visits, bookings, prefix="r_")
    term = "Spring 2022"
    # The corrected export of the term: its rows without the study room, a real
    # kind of correction (a mis-tagged import of study-room check-ins).
    corrected = visits.where((F.col("term") == term) & ~F.col("service").eqNullSafe("Study - Room 2401"))
    new_visits = visits.where(~F.col("term").eqNullSafe(term)).unionByName(corrected).select(*VISIT_COLUMNS)
    outputs = {**jobs.TERM_OUTPUTS, **jobs.WHOLE_OUTPUTS}
    report = jobs.refresh_term(spark, corrected, term, bookings, prefix="r_")
    assert {r.output for r in report.collect()} == set(outputs)
    assert _bag(spark.table("r_visit_history").select(*VISIT_COLUMNS)) == _bag(new_visits)
    for name, build in outputs.items():
        expected = build(new_visits, bookings)
        assert _rounded(spark.table("r_" + name).select(*expected.columns)) == _rounded(expected), name


def test_saved_outputs_are_not_rebuilt(spark):
    source = data_dir("odd")
    visits, bookings = load_visits(spark, source), load_bookings(spark, source)
    jobs.save_missing_outputs(visits, bookings, prefix="k_")
    files = set(spark.table("k_segments").inputFiles())
    jobs.save_missing_outputs(visits, bookings, prefix="k_")
    assert files and set(spark.table("k_segments").inputFiles()) == files
