"""Hand-worked answers of the standing, matching, span, staffing and merging analyses, on made-up logs."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from tests.compare import data_dir
from visitlens.operators import matching, merging, spans, staffing
from visitlens.schema import BOOKING_COLUMNS, BOOKINGS_SCHEMA, STUDY_SERVICE, TERMS_SCHEMA, VISIT_COLUMNS, VISITS_SCHEMA, WALK_IN_STUDENT
from visitlens.sources.tables import load_bookings, load_visits

MONDAY = dt.date(2021, 8, 30)


def _log(spark, rows, columns=VISIT_COLUMNS, schema=VISITS_SCHEMA):
    """Made-up rows from (column, value) settings; other columns NULL."""
    return spark.createDataFrame([tuple(row.get(c) for c in columns) for row in rows], schema)


def _terms(spark):
    return spark.createDataFrame(
        [("Fall", "21", MONDAY, MONDAY + dt.timedelta(20), 3), ("Spring", "21", MONDAY + dt.timedelta(28), MONDAY + dt.timedelta(34), 1)], TERMS_SCHEMA
    )


def _day(n):
    return MONDAY + dt.timedelta(n)


def _at(n, hour, minute=0):
    return dt.datetime.combine(_day(n), dt.time(hour, minute))


def _bag(df):
    return Counter(map(tuple, df.collect()))


def test_tutored_students_and_their_likes(spark):
    def student(number, tutored=False, back=False, week=1, service=STUDY_SERVICE):
        first = {"student_id": number, "term": "Fall", "week_no": week, "service": service}
        yield first
        if tutored:
            yield {**first, "service": "Drop-in"}
        if back:
            yield {"student_id": number, "term": "Spring"}

    people = [
        student(1, tutored=True, back=True), student(2, tutored=True), student(3, tutored=True, back=True, week=2),
        student(4, back=True, service=" study - room 2401"), student(5), student(6), student(WALK_IN_STUDENT, back=True),
        student(7, tutored=True, service="Writing"), student(8, tutored=True, week=None), student(9, week=None, back=True),
    ]
    got = matching.matched_return_rates(_log(spark, [row for person in people for row in person]), _terms(spark)).collect()
    assert [r[:4] for r in map(tuple, got)] == [("Fall", "Used Once", 4, 3)]
    assert abs(got[0].tutored_return - 1 / 3) < 1e-9
    assert abs(got[0].untutored_return - (1 / 3 + 1 / 3 + 1) / 3) < 1e-9


def test_students_in_spans(spark):
    rows = [(1, 1, "A"), (1, 3, "A"), (2, 2, "B"), (2, 2, "B"), (3, 3, None), (None, 1, "A"), (4, 4, "A"), (5, None, "A")]
    log = _log(spark, [{"student_id": s, "week_no": w, "service": v, "term": "Fall"} for s, w, v in rows])
    got = {(r.from_week, r.to_week, r.service): r.students for r in spans.students_by_week_span(log, _terms(spark)).collect()}
    assert got == {
        (1, 1, "A"): 1, (1, 2, "A"): 1, (1, 3, "A"): 1, (2, 3, "A"): 1, (3, 3, "A"): 1, (1, 2, "B"): 1, (1, 3, "B"): 1, (2, 2, "B"): 1, (2, 3, "B"): 1,
        (1, 1, None): 1, (1, 2, None): 2, (1, 3, None): 3, (2, 2, None): 1, (2, 3, None): 3, (3, 3, None): 2,
    }


def test_half_hour_loads(spark):
    def visit(day, hour, minute, hours, student=1, service="Drop-in"):
        return {"student_id": student, "term": "Fall", "visit_date": _day(day), "start_ts": _at(day, hour, minute), "duration_hours": hours, "service": service}

    rows = [
        visit(0, 9, 0, 0.5), visit(0, 9, 0, 0.5), visit(0, 9, 15, 0.5, 2), visit(0, 9, 30, 0.25, 3),
        visit(7, 9, 0, 0.5), visit(14, 23, 45, 2.0), visit(1, 9, 0, 13.0), visit(1, 9, 0, 1.0, service="Study - Room 2401 "), visit(22, 9, 0, 1.0),
    ]
    assert _bag(staffing.staffing_needs(_log(spark, rows), _terms(spark))) == Counter(
        [("Fall", "Drop-in", "Monday", 18, 3, 1, 2, 2), ("Fall", "Drop-in", "Monday", 19, 3, 0, 2, 2), ("Fall", "Drop-in", "Monday", 47, 3, 0, 1, 1)]
    )


def test_records_of_both_logs(spark):
    row = {"student_id": 1, "visit_date": _day(0), "start_ts": _at(0, 9), "term": "Fall"}
    log = _log(spark, [{**row, "mode": "b"}, {**row, "mode": "a", "start_ts": dt.datetime(1899, 12, 30, 9)}, {**row, "student_id": WALK_IN_STUDENT}, {"mode": "x"}])
    booked = [{**row, "mode": "c", "subject": "M", "service_kind": "K"}, {**row, "student_id": WALK_IN_STUDENT, "mode": "c"}, {"mode": "x", "organization": "O"}]
    merged = merging.merged_visit_log(log, _log(spark, booked, BOOKING_COLUMNS, BOOKINGS_SCHEMA))
    picked = merged.select("student_id", "start_ts", "mode", "subject", "service_kind", "organization", "log_rows", "booking_rows")
    assert _bag(picked) == Counter(
        [
            (1, _at(0, 9), "a", "M", "K", None, 2, 1),
            (WALK_IN_STUDENT, _at(0, 9), None, None, None, None, 1, 0),
            (WALK_IN_STUDENT, _at(0, 9), "c", None, None, None, 0, 1),
            (None, None, "x", None, None, "O", 1, 1),
        ]
    )


def test_merging_keeps_every_row_and_ignores_their_order(spark):
    visits, bookings = load_visits(spark, data_dir("odd")), load_bookings(spark, data_dir("odd"))
    merged = _bag(merging.merged_visit_log(visits, bookings))
    assert sum(r[-2] * n for r, n in merged.items()) == visits.count()
    assert sum(r[-1] * n for r, n in merged.items()) == bookings.count()
    assert _bag(merging.merged_visit_log(visits.orderBy("mode"), bookings.orderBy("term"))) == merged
