"""Levels of demand against all ways to cut a series, and on made-up calendars."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import numpy as np
import pytest

from tests.compare import data_dir
from visitlens.operators import shifts
from visitlens.schema import TERMS_SCHEMA, VISITS_SCHEMA
from visitlens.sources.tables import load_terms, load_visits


def _cost(values, starts, penalty):
    return sum(((part - part.mean()) ** 2).sum() + penalty for part in np.split(values, starts[1:]))


@pytest.mark.parametrize("min_length", [1, 2, 3])
def test_levels_are_the_best_of_all_cuts(min_length):
    draw = random.Random(4)
    for n in range(1, 10):
        values = np.array([draw.choice([2, 3, 4, 20, 21]) for _ in range(n)], dtype=float)
        for penalty in (0.5, 30.0):
            cuts = [[0, *c] for k in range(n) for c in combinations(range(1, n), k)]
            allowed = [c for c in cuts if c == [0] or min(np.diff([*c, n])) >= min_length]
            got = shifts.level_starts(values, penalty, min_length)
            assert got in allowed
            assert _cost(values, got, penalty) == pytest.approx(min(_cost(values, c, penalty) for c in allowed))


def _visits(spark, weekly):
    """Made-up visits: ``weekly`` maps (service, term) to the first day and the visits of each week."""
    rows = []
    for (service, term), (start, counts) in weekly.items():
        for week, n in enumerate(counts):
            day = start + dt.timedelta(days=7 * week + 2)
            rows += [{"student_id": i, "term": term, "service": service, "visit_date": day} for i in range(n)]
    return spark.createDataFrame([tuple(r.get(f.name) for f in VISITS_SCHEMA) for r in rows], VISITS_SCHEMA)


def test_shift_within_and_between_terms(spark):
    fall, spring = dt.date(2021, 8, 23), dt.date(2022, 1, 17)
    terms = spark.createDataFrame(
        [("F", "y", fall, fall + dt.timedelta(days=55), 8), ("S", "y", spring, spring + dt.timedelta(days=55), 8)], TERMS_SCHEMA
    )
    weekly = {
        ("doubled", "F"): (fall, [20, 22, 19, 21, 60, 62, 59, 61]), ("doubled", "S"): (spring, [60, 58, 61, 62, 60, 59, 61, 60]),
        ("fell", "F"): (fall, [50, 51, 49, 50, 52, 50, 49, 51]), ("fell", "S"): (spring, [10, 11, 0, 10, 9, 10, 12, 11]),
        ("steady", "F"): (fall, [30, 35, 28, 31, 33, 29, 30, 32]), ("once", "S"): (spring, [1]),
    }
    got = {r.service: r for r in shifts.demand_shifts(_visits(spark, weekly), terms).collect()}
    assert set(got) == {"doubled", "fell"}
    assert (got["doubled"].term, got["doubled"].week, got["doubled"].starts_on) == ("F", 5, fall + dt.timedelta(days=28))
    assert got["doubled"].visits_before == pytest.approx(20.5)
    assert (got["fell"].term, got["fell"].week, got["fell"].starts_on) == ("S", 1, spring)
    assert got["fell"].visits_after == pytest.approx(73 / 8)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_levels_differ_and_empty_logs_have_none(spark, scale):
    visits, terms = load_visits(spark, data_dir(scale)), load_terms(spark, data_dir(scale))
    assert all(r.visits_before != r.visits_after for r in shifts.demand_shifts(visits, terms).collect())
    assert shifts.demand_shifts(visits.limit(0), terms).collect() == []
