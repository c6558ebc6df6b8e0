"""How many tutoring visits run at once in each half hour of the week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitlens.operators.visits import distinct_visits
from visitlens.schema import STUDY_SERVICE

_HOUR = 3_600_000_000
_HALF_HOUR = _HOUR // 2


def half_hour_loads(visits: DataFrame, terms: DataFrame, study_service: str = STUDY_SERVICE, max_hours: float = 12.0) -> DataFrame:
    """Highest number of tutoring visits in progress at one moment, per date and half hour with any.

    Takes distinct visits in their term's dates with a sound check-in and length;
    a visit ends at midnight at the latest. Starts and ends are added up per
    moment before they are ordered, so a busy day costs its distinct moments.
    """
    begin = F.expr("timestampdiff(MICROSECOND, cast(visit_date as timestamp_ntz), start_ts)")
    end = F.least(begin + F.round(F.col("duration_hours") * _HOUR).cast("long"), F.lit(24 * _HOUR))
    sound = (
        (F.lower(F.trim("service")) != study_service.lower())
        & (F.col("duration_hours") > 0)
        & (F.col("duration_hours") <= max_hours)
        & (F.to_date("start_ts") == F.col("visit_date"))
    )
    calendar = terms.select("term", "starts_on", "ends_on")
    used = distinct_visits(visits.where(sound)).join(calendar, on="term").where(F.col("visit_date").between(F.col("starts_on"), F.col("ends_on")))
    steps = F.array(F.struct(begin.alias("moment"), F.lit(1).alias("step")), F.struct(end.alias("moment"), F.lit(-1).alias("step")))
    day = ["term", "service", "visit_date"]
    moments = used.select(*day, F.inline(steps)).groupBy(*day, "moment").agg(F.sum("step").alias("step"))
    order = Window.partitionBy(*day).orderBy("moment")
    levels = moments.select(
        *day, "moment", F.lead("moment").over(order).alias("until"), F.sum("step").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("load")
    ).where("load > 0 and until is not null")
    first, last = (F.floor(m / _HALF_HOUR).cast("int") for m in (F.col("moment"), F.col("until") - 1))
    spread = levels.select(*day, "load", F.explode(F.sequence(first, last)).alias("half_hour"))
    return spread.groupBy(*day, "half_hour").agg(F.max("load").alias("load"))


def _smallest_covering(percent: int) -> Column:
    """The smallest load that ``percent`` of all dates don't exceed; dates beyond ``loads`` had none."""
    place = F.expr(f"({percent} * dates + 99) div 100 - (dates - size(loads))")
    return F.when(place <= 0, F.lit(0).cast("long")).otherwise(F.get("loads", (place - 1).cast("int")))


def staffing_needs(visits: DataFrame, terms: DataFrame, study_service: str = STUDY_SERVICE) -> DataFrame:
    """Typical, busy and peak load per term, service, weekday and half hour.

    ``typical`` and ``busy`` are not exceeded on half and on nine tenths of the
    weekday's ``dates`` in the term; dates without visits count with load 0.
    """
    weekday = F.date_format("visit_date", "EEEE").alias("weekday")
    dates = terms.select("term", F.explode(F.sequence("starts_on", "ends_on")).alias("visit_date")).groupBy("term", weekday).agg(F.count(F.lit(1)).alias("dates"))
    # A list holds at most a load per date of the term.
    loads = half_hour_loads(visits, terms, study_service).groupBy("term", "service", weekday, "half_hour").agg(F.sort_array(F.collect_list("load")).alias("loads"))
    return loads.join(dates, on=["term", "weekday"]).select(
        "term", "service", "weekday", "half_hour", "dates",
        _smallest_covering(50).alias("typical"), _smallest_covering(90).alias("busy"), F.array_max("loads").alias("peak"),
    )


# Reference SQL (DuckDB, over views named like the tables): the load is highest
# when a visit starts or when the half hour begins, so those moments are counted.
STAFFING_NEEDS_SQL = f"""
WITH u AS (SELECT DISTINCT v.*, start_ts + to_microseconds(CAST(round(duration_hours * {_HOUR}) AS BIGINT)) AS end_ts
           FROM visits v JOIN terms t ON v.term = t.term AND visit_date BETWEEN starts_on AND ends_on
           WHERE lower(trim(service)) <> lower('{STUDY_SERVICE}') AND duration_hours > 0 AND duration_hours <= 12
                 AND CAST(start_ts AS DATE) = visit_date),
m AS (SELECT DISTINCT term, service, visit_date, moment FROM (
        SELECT term, service, visit_date, start_ts AS moment FROM u
        UNION ALL
        SELECT term, service, visit_date, CAST(visit_date AS TIMESTAMP) + to_minutes(CAST(30 * h AS INTEGER)) FROM u, range(48) r(h)
        WHERE CAST(visit_date AS TIMESTAMP) + to_minutes(CAST(30 * h AS INTEGER)) BETWEEN start_ts AND end_ts)),
l AS (SELECT m.term, m.service, m.visit_date, m.moment, count(*) AS load
      FROM m JOIN u ON u.term = m.term AND u.service = m.service AND u.visit_date = m.visit_date AND m.moment >= u.start_ts AND m.moment < u.end_ts
      GROUP BY ALL),
h AS (SELECT term, service, visit_date, CAST(hour(moment) * 2 + minute(moment) // 30 AS INTEGER) AS half_hour, max(load) AS load FROM l GROUP BY ALL),
d AS (SELECT term, CAST(x AS DATE) AS visit_date, dayname(x) AS weekday FROM terms, range(CAST(starts_on AS TIMESTAMP), ends_on + INTERVAL 1 DAY, INTERVAL 1 DAY) r(x)),
g AS (SELECT DISTINCT h.term, service, weekday, half_hour FROM h JOIN d ON h.term = d.term AND h.visit_date = d.visit_date)
SELECT g.term, g.service, g.weekday, g.half_hour, count(*) AS dates,
       CAST(quantile_disc(coalesce(load, 0), 0.5) AS BIGINT) AS typical, CAST(quantile_disc(coalesce(load, 0), 0.9) AS BIGINT) AS busy, max(load) AS peak
FROM g JOIN d ON g.term = d.term AND g.weekday = d.weekday
     LEFT JOIN h ON h.term = g.term AND h.service = g.service AND h.half_hour = g.half_hour AND h.visit_date = d.visit_date
GROUP BY ALL"""
