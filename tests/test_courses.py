"""Course pairs and communities against SQL and a brute-force union-find."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, data_dir, duck_connection
from visitlens.operators import courses
from visitlens.schema import WALK_IN_STUDENT
from visitlens.sources.tables import load_visits


@pytest.mark.parametrize("block", [1, 2, 5])
@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_blocked_pairs_match_sql(spark, scale, block):
    source = data_dir(scale)
    taken = courses.tutored_courses(load_visits(spark, source))
    got = courses.course_pairs(taken, block=block)
    assert assert_same(got, duck_connection(source), courses.COURSE_COHORT_MATRIX_SQL) > 0


def test_pairs_of_one_heavy_student(spark):
    # Made-up rows: one account tutored in seven courses, one student in two, a NULL term.
    rows = [(1, "T", f"C{i}") for i in range(7)] + [(2, "T", "C1"), (2, "T", "C5"), (3, None, "C1"), (3, None, "C2")]
    taken = spark.createDataFrame(rows, "student_id bigint, term string, course string").select(
        "term", "student_id", "course"
    )
    got = {(r.term, r.course_a, r.course_b): r.students for r in courses.course_pairs(taken, block=3).collect()}
    expected = {("T", f"C{i}", f"C{j}"): 1 for i in range(7) for j in range(i + 1, 7)}
    expected[("T", "C1", "C5")] = 2
    expected[(None, "C1", "C2")] = 1
    assert got == expected


def _union_find_communities(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    out = {}
    for members in groups.values():
        label = min(members)
        for n in members:
            out[n] = (label, len(members))
    return out


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_communities_match_union_find(spark, scale):
    source = data_dir(scale)
    con = duck_connection(source)
    tutored = f"""
        SELECT DISTINCT term, student_id, course FROM visits
        WHERE service <> 'Study - Room 2401' AND course <> 'NULL' AND student_id IS NOT NULL
    """
    nodes = [r[0] for r in con.execute(f"SELECT DISTINCT course FROM ({tutored})").fetchall()]
    links = con.execute(
        f"""
        WITH t AS ({tutored}),
        n AS (SELECT term, course, count(*) AS n FROM t GROUP BY ALL),
        s AS (
          SELECT a.term, a.course AS ca, b.course AS cb, count(*) AS s
          FROM t a JOIN t b ON a.term IS NOT DISTINCT FROM b.term AND a.student_id = b.student_id
                          AND a.course < b.course
          GROUP BY ALL
        )
        SELECT s.ca, s.cb FROM s
        JOIN n na ON na.term IS NOT DISTINCT FROM s.term AND na.course = s.ca
        JOIN n nb ON nb.term IS NOT DISTINCT FROM s.term AND nb.course = s.cb
        WHERE s.s >= 3 AND s.s >= 0.1 * least(na.n, nb.n)
        """
    ).fetchall()
    expected = _union_find_communities(nodes, links)
    got = {r.course: (r.community, r.size) for r in courses.course_communities(load_visits(spark, source)).collect()}
    assert got == expected
    assert any(size > 1 for _, size in got.values())


def _walk_shares(taken, damping=0.85):
    """Solve for the shares of the walk with one equation per course."""
    names = sorted({c for _, _, c in taken})
    at = {c: i for i, c in enumerate(names)}
    shared = np.zeros((len(names), len(names)))
    groups = {}
    for term, student, course in taken:
        groups.setdefault((term, student), set()).add(course)
    for courses_of_one in groups.values():
        for a in courses_of_one:
            for b in courses_of_one - {a}:
                shared[at[a], at[b]] += 1
    total = shared.sum(axis=1, keepdims=True)
    go = np.where(total > 0, shared / np.maximum(total, 1), 1 / len(names))
    solved = np.linalg.solve(np.eye(len(names)) - damping * go.T, np.full(len(names), (1 - damping) / len(names)))
    return {c: (int((shared[i] > 0).sum()), solved[i]) for c, i in at.items()}


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_centrality_solves_the_equations_of_the_walk(spark, scale):
    visits = load_visits(spark, data_dir(scale))
    lonely = visits.where("student_id is not null and course is not null and service is not null").limit(1)
    # Made-up rows: a student of one course that nobody else takes.
    visits = visits.unionByName(lonely.withColumns({"student_id": F.lit(-5).cast("int"), "course": F.lit("LONELY 1"), "service": F.lit("Drop-in Tutoring")}))
    taken = [tuple(r) for r in courses.tutored_courses(visits).where(F.col("student_id") != WALK_IN_STUDENT).collect()]
    got = {r.course: r for r in courses.course_centrality(visits).collect()}
    expected = _walk_shares(taken)
    assert set(got) == set(expected) and got["LONELY 1"].partners == 0
    for course, (partners, share) in expected.items():
        assert got[course].partners == partners
        assert got[course].centrality == pytest.approx(share, abs=1e-5)
    assert courses.course_centrality(visits.limit(0)).collect() == []
