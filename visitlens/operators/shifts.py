"""Find the weeks in which demand for a service moved to another level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.operators.models import tutoring_weeks
from visitlens.schema import STUDY_SERVICE

#: Median distance of two normal values with standard deviation 1.
_MEDIAN_STEP = 0.954


def level_starts(values: np.ndarray, penalty: float, min_length: int = 1) -> list[int]:
    """Cut a series into levels so that squared distances to their means plus ``penalty`` per level are least.

    Returns where each level starts, 0 first. A level has at least
    ``min_length`` values; a shorter series is one level. The best cut of every
    beginning of the series is extended, so no combination of cuts is missed.
    """
    n = len(values)
    sums, squares = (np.append(0.0, np.cumsum(x, dtype=float)) for x in (values, np.square(values, dtype=float)))
    best, last = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int)
    best[0] = 0.0
    for end in range(min_length, n + 1):
        begin = np.arange(end - min_length + 1)
        misfit = squares[end] - squares[begin] - (sums[end] - sums[begin]) ** 2 / (end - begin)
        total = best[begin] + misfit + penalty
        last[end] = np.argmin(total)
        best[end] = total[last[end]]
    starts, end = [], n
    while end:
        end = int(last[end])
        starts.append(end)
    return starts[::-1] or [0]


def _shifts(strictness: float, min_weeks: int):
    def run(weeks: pd.DataFrame) -> pd.DataFrame:
        weeks = weeks.sort_values(["starts_on", "term"], ignore_index=True)
        visits = weeks["visits"].to_numpy(dtype=float)
        steps = np.abs(np.diff(visits))
        # Counts scatter at least like independent arrivals.
        noise = max((np.median(steps) / _MEDIAN_STEP) ** 2 if len(steps) else 0.0, visits.mean(), 1.0)
        starts = level_starts(visits, strictness * noise * np.log(len(visits) + 1), min_weeks)
        means = [part.mean() for part in np.split(visits, starts[1:])]
        found = weeks.loc[starts[1:], ["service", "term", "week", "starts_on"]]
        return found.assign(visits_before=means[:-1], visits_after=means[1:])

    return run


def demand_shifts(
    visits: DataFrame, terms: DataFrame, strictness: float = 3.0, min_weeks: int = 3, study_service: str = STUDY_SERVICE
) -> DataFrame:
    """Weeks from which a tutoring service had a new level of visits a week.

    A service's series holds all calendar weeks of the terms that it was used
    in, one after the other; breaks between terms are left out. The rhythm of a
    term counts: rises towards midterms and finals are levels too. A level lasts
    at least ``min_weeks`` weeks and must explain more than chance does:
    ``strictness`` times the usual scatter between neighbouring weeks times the
    logarithm of the series' length. ``visits_before`` and ``visits_after`` are
    the mean weekly visits of the two levels, ``starts_on`` the week's first day.

    Visits are counted per week first, so a task gets one row per calendar week
    of a service, however many visits there are.
    """
    weekly = tutoring_weeks(visits, terms, study_service).join(terms.select("term", "starts_on"), on="term")
    series = weekly.select("service", "term", "week", F.expr("date_add(starts_on, 7 * (week - 1))").alias("starts_on"), "visits")
    return series.groupBy("service").applyInPandas(
        _shifts(strictness, min_weeks),
        "service string, term string, week int, starts_on date, visits_before double, visits_after double",
    )
