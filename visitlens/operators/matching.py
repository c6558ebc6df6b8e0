"""Compare tutored students with similar ones who had no tutoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlens.functions.labels import sql_usage_band, usage_band
from visitlens.operators.visits import distinct_visits
from visitlens.schema import STUDY_SERVICE, WALK_IN_STUDENT


def matched_return_rates(
    visits: DataFrame, terms: DataFrame, study_service: str = STUDY_SERVICE, shared_account: int = WALK_IN_STUDENT
) -> DataFrame:
    """Return rates of tutored studying students and of their untutored likes, per term and study band.

    Students with a study visit are alike when term, usage band of their study
    visits and first week of study agree (unknown weeks agree too). ``matched``
    tutored students have an untutored like; ``tutored_return`` is the share of
    them seen again in the next term, ``untutored_return`` the mean share among
    each one's likes. The calendar's last term has no next one and no rows.

    Likes are never paired: a group of them needs only its four counts.
    """
    calendar = terms.select("term", F.row_number().over(Window.orderBy("starts_on", "term")).alias("place"))
    last = calendar.agg(F.max("place").alias("last"))
    study = F.coalesce(F.lower(F.trim("service")) == study_service.lower(), F.lit(False))
    known = visits.where(F.col("student_id").isNotNull() & (F.col("student_id") != shared_account))
    per_term = distinct_visits(known).groupBy("student_id", "term").agg(
        F.count_if(study).alias("studies"),
        F.bool_or(~study & F.col("service").isNotNull()).alias("tutored"),
        F.min(F.when(study, F.col("week_no"))).alias("first_week"),
    )
    # A student has at most a row per term here.
    following = F.lead("place").over(Window.partitionBy("student_id").orderBy("place"))
    back = F.coalesce(following == F.col("place") + 1, F.lit(False)).cast("int")
    students = per_term.join(calendar, on="term").withColumn("back", back).where("studies > 0").join(last, F.col("place") < F.col("last"))
    alike = students.groupBy("term", usage_band("studies").alias("study_band"), "first_week").agg(
        F.count_if("tutored").alias("tutored"),
        F.count_if(~F.col("tutored")).alias("others"),
        F.sum(F.when(F.col("tutored"), F.col("back")).otherwise(0)).alias("tutored_back"),
        F.sum(F.when(~F.col("tutored"), F.col("back")).otherwise(0)).alias("others_back"),
    )
    met = F.col("others") > 0
    matched = F.sum(F.when(met, F.col("tutored")).otherwise(0))
    return (
        alike.groupBy("term", "study_band")
        .agg(
            F.sum("tutored").alias("tutored"),
            matched.alias("matched"),
            F.try_divide(F.sum(F.when(met, F.col("tutored_back"))), matched).alias("tutored_return"),
            F.try_divide(F.sum(F.when(met, F.col("tutored") * F.col("others_back") / F.col("others"))), matched).alias("untutored_return"),
        )
        .where("tutored > 0")
    )


# Reference SQL (DuckDB, over views named like the tables), student by student.
MATCHED_RETURN_RATES_SQL = f"""
WITH c AS (SELECT term, lead(term) OVER (ORDER BY starts_on) AS next_term FROM terms),
v AS (SELECT DISTINCT * FROM visits WHERE student_id IS NOT NULL AND student_id <> {WALK_IN_STUDENT}),
k AS (SELECT *, coalesce(lower(trim(service)) = lower('{STUDY_SERVICE}'), false) AS study FROM v),
s AS (SELECT k.term, k.student_id, {sql_usage_band("count(*) FILTER (study)")} AS study_band,
             coalesce(min(week_no) FILTER (study), -1) AS first_week,
             bool_or(NOT study AND service IS NOT NULL) AS tutored,
             CASE WHEN EXISTS (FROM v b WHERE b.student_id = k.student_id AND b.term = c.next_term) THEN 1.0 ELSE 0.0 END AS back
      FROM k JOIN c ON k.term = c.term AND c.next_term IS NOT NULL
      GROUP BY k.term, k.student_id, c.next_term HAVING bool_or(study)),
u AS (SELECT term, study_band, first_week, avg(back) AS back FROM s WHERE NOT tutored GROUP BY ALL)
SELECT term, study_band, count(*) AS tutored, count(u.back) AS matched,
       avg(s.back) FILTER (u.back IS NOT NULL) AS tutored_return, avg(u.back) AS untutored_return
FROM s LEFT JOIN u USING (term, study_band, first_week) WHERE tutored GROUP BY term, study_band"""
