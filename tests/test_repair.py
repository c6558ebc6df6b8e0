"""Spelling votes, course titles and check-in times of the repaired log, on small made-up logs."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from tests.compare import data_dir
from visitlens.operators import quality, repair
from visitlens.plans import jobs
from visitlens.schema import VISIT_COLUMNS, VISITS_SCHEMA
from visitlens.sources.tables import load_visits

DAY = dt.date(2021, 9, 1)


def _log(spark, *rows):
    """Made-up visits from (column, value) settings; other columns NULL."""
    return spark.createDataFrame([tuple(row.get(c) for c in VISIT_COLUMNS) for row in rows], VISITS_SCHEMA)


def _odd_names(spark, services):
    report = quality.visit_quality_report(_log(spark, *[{"service": s, "duration_hours": 1.0} for s in services]))
    return {r.check: r.rows for r in report.collect()}.get("service_spacing_or_case", 0)


def test_only_minor_spellings_of_a_service_are_suspicious(spark):
    assert _odd_names(spark, ["Drop-in"] * 3 + ["drop-in"]) == 1
    assert _odd_names(spark, ["Drop-in"] * 2 + ["drop-in"] * 2) == 2
    assert _odd_names(spark, ["Drop-in"] * 3) == 0
    # A main spelling with an outer space still differs from its trimmed form.
    assert _odd_names(spark, ["Drop-in "] * 2 + ["drop-in "]) == 3


def test_repairs_by_hand(spark):
    noon = dt.datetime(1899, 12, 30, 12, 15)
    log = _log(
        spark,
        {"student_id": 1, "mode": "Online", "service": "Drop-in", "course": "M 1", "course_title": "Algebra", "visit_date": DAY, "start_ts": noon},
        {"student_id": 2, "mode": "Online", "service": "drop-in ", "course": "M 1", "course_title": "algebra"},
        {"student_id": 3, "mode": " online", "service": "Drop-in", "course": "M 1", "course_title": None, "start_ts": noon},
        {"student_id": 4, "mode": None, "service": None, "course": None, "course_title": "Caf\u00e9", "visit_date": DAY, "start_ts": dt.datetime(2021, 9, 2, 8)},
        {"student_id": 5, "mode": "NULL", "service": "Cafe\u0301", "course": "M 2"},
        {"student_id": 6, "mode": "NULL", "service": "Caf\u00e9", "course": "m 1", "course_title": "Other"},
    )
    got = {r.student_id: (r.mode, r.service, r.course_title, r.start_ts) for r in repair.repaired_visits(log).collect()}
    assert got == {
        1: ("Online", "Drop-in", "Algebra", dt.datetime(2021, 9, 1, 12, 15)),
        2: ("Online", "Drop-in", "Algebra", None),
        3: ("Online", "Drop-in", "Algebra", noon),
        4: (None, None, "Caf\u00e9", dt.datetime(2021, 9, 2, 8)),
        5: ("NULL", "Cafe\u0301", None, None),
        6: ("NULL", "Cafe\u0301", "Other", None),
    }


def test_repairing_twice_changes_nothing_and_a_rerun_replaces_the_table(spark):
    visits = load_visits(spark, data_dir("odd"))
    for _ in range(2):
        once = jobs.build_repaired_visits(visits, table="t_repaired")
    rows = Counter(tuple(r) for r in once.collect())
    assert sum(rows.values()) == visits.count()
    assert Counter(tuple(r) for r in repair.repaired_visits(once).collect()) == rows
    assert Counter(tuple(r) for r in repair.repaired_visits(visits.orderBy("start_ts")).collect()) == rows


def test_empty_log(spark):
    assert repair.repaired_visits(_log(spark)).collect() == []
