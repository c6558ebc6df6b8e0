"""Similar titles and course sets against plain loops over all pairs and combinations."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from tests.compare import data_dir, duck_connection
from visitlens.operators import catalog
from visitlens.schema import STUDY_SERVICE, WALK_IN_STUDENT
from visitlens.sources.tables import load_bookings, load_visits


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _similar(rows, max_edits=2, min_length=8):
    """Rows of (course, title) to the expected pairs."""
    count, courses = Counter(t for _, t in rows), {}
    for course, title in rows:
        courses.setdefault(title, set()).add(course)
    titles = [t for t in count if t not in (None, "NULL") and len(t) >= min_length]
    out = set()
    for a, b in combinations(titles, 2):
        if _edits(a, b) <= max_edits:
            main, other = sorted((a, b), key=lambda t: (-count[t], t))
            out.add((main, other, _edits(a, b), count[main], count[other], bool((courses[a] & courses[b]) - {None})))
    return out


def test_similar_titles_of_made_up_typing_errors(spark):
    draw = random.Random(11)
    base = ["Linear Algebra", "Organic Chemistry", "Café Culture", "aaaaaaaaaa", "Calculus I", "Calculus 1", "NULL", None, "Short", "12345678"]
    rows = []
    for _ in range(250):
        title = draw.choice(base)
        for _ in range(draw.randint(0, 3) if title and len(title) > 7 else 0):
            at = draw.randint(0, len(title))
            title = title[:at] + draw.choice(["", "x", "é", "a"]) + title[at + draw.randint(0, 1) :]
        rows.append((draw.choice(["C 1", "C 2", None]), title))
    log = spark.createDataFrame(rows, "course string, course_title string")
    got = catalog.similar_course_titles(log, log.limit(0)).collect()
    expected = _similar(rows)
    assert len(got) == len(expected) > 50
    assert {tuple(bool(v) if i == 5 else v for i, v in enumerate(r)) for r in got} == expected


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_similar_titles_of_the_logs(spark, scale):
    source = data_dir(scale)
    rows = duck_connection(source).execute("SELECT course, course_title FROM visits UNION ALL SELECT course, course_title FROM bookings").fetchall()
    got = catalog.similar_course_titles(load_visits(spark, source), load_bookings(spark, source)).collect()
    assert {tuple(r)[:5] for r in got} == {r[:5] for r in _similar(rows)}


def test_course_sets_equal_counting_all_combinations(spark):
    source = data_dir("sf0.001")
    rows = duck_connection(source).execute(
        f"SELECT list(DISTINCT course) FROM visits WHERE service <> '{STUDY_SERVICE}' AND course <> 'NULL' AND student_id <> {WALK_IN_STUDENT} GROUP BY student_id, term"
    ).fetchall()
    sets = Counter(c for (taken,) in rows for n in range(3, len(taken) + 1) for c in combinations(sorted(taken), n))
    expected = {c: n for c, n in sets.items() if n >= 0.02 * len(rows)}
    got = catalog.frequent_course_sets(load_visits(spark, source), min_share=0.02).collect()
    assert {tuple(r.courses): r.students for r in got} == expected
    assert all(r.n_courses == len(r.courses) for r in got)
    assert catalog.frequent_course_sets(load_visits(spark, source).limit(0)).collect() == []
