"""Private usage counts: one student's share is limited, and the noise has its stated spread."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import data_dir, duck_connection
from visitlens.operators import publishing
from visitlens.schema import STUDY_SERVICE, WALK_IN_STUDENT
from visitlens.sources.tables import load_visits


def _counts(frame):
    return {(r.term, r.service): (r.students, r.visits) for r in frame.collect()}


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_without_a_tight_limit_all_visits_count(spark, scale):
    source = data_dir(scale)
    rows = duck_connection(source).execute(
        f"""SELECT term, service, student_id, count(*) FROM (SELECT DISTINCT * FROM visits)
            WHERE service <> '{STUDY_SERVICE}' AND student_id <> {WALK_IN_STUDENT} GROUP BY ALL"""
    ).fetchall()
    expected = defaultdict(lambda: (0, 0))
    for term, service, _, n in rows:
        students, visits = expected[term, service]
        expected[term, service] = (students + 1, visits + min(n, 3))
    assert _counts(publishing.bounded_usage(load_visits(spark, source), 1000, 3)) == expected


def test_one_student_changes_little(spark):
    visits = load_visits(spark, data_dir("sf0.001"))
    groups = Counter(r.student_id for r in visits.where(F.col("student_id") != WALK_IN_STUDENT).select("student_id", "term", "service").distinct().collect())
    before = _counts(publishing.bounded_usage(visits, 2, 3))
    for student, _ in groups.most_common(2):
        after = _counts(publishing.bounded_usage(visits.where(F.col("student_id") != student), 2, 3))
        changes = [(a - c, b - d) for g, (a, b) in before.items() for c, d in [after.get(g, (0, 0))] if (a, b) != (c, d)]
        assert len(changes) == 2 and all(a == 1 and 1 <= b <= 3 for a, b in changes)


def test_noise_spread(spark):
    """Chances fall by a fixed factor per step, alike on both sides."""
    noise = spark.range(40_000).select(publishing.whole_noise("k", "x", ["id"], 3.0).alias("n"))
    seen = Counter(r.n for r in noise.collect())
    fall = math.exp(-1 / 3)
    for n in range(-6, 7):
        assert seen[n] / 40_000 == pytest.approx((1 - fall) / (1 + fall) * fall ** abs(n), abs=0.008)


def test_published_counts(spark):
    visits = load_visits(spark, data_dir("sf0.001"))
    exact = _counts(publishing.bounded_usage(visits, 6, 10))
    # Hardly any noise is left: groups of two or more students come out as they are.
    loose = _counts(publishing.private_usage_counts(visits, epsilon=1e6))
    assert loose == {g: c for g, c in exact.items() if c[0] >= 2}
    first, again, other = (_counts(publishing.private_usage_counts(visits, epsilon=20.0, key=k)) for k in ("a", "a", "b"))
    assert first == again != other
    least = 1 + math.ceil(0.6 * math.log(6 / 1e-6))
    assert first and all(s >= least and v >= 0 for s, v in first.values())
    assert publishing.private_usage_counts(visits.limit(0)).collect() == []
