"""Reference SQL of what each live view of the export feed holds once every line has arrived.

Runs over the view ``visit_lines``, for checks of the streamed tables.
"""

from visitlens.schema import STUDY_SERVICE
from visitlens.sources.exports import ACCEPTED_LINES_CTES

STREAMING_LATE_LINES_SQL = ACCEPTED_LINES_CTES + """
SELECT line_id, source_file, student_id, visit_date, loaded_ts,
       CAST(date_diff('day', visit_date, CAST(loaded_ts AS DATE)) AS INTEGER) AS days_late
FROM accepted
WHERE visit_date IS NOT NULL AND loaded_ts >= CAST(visit_date + INTERVAL 8 DAY AS TIMESTAMP)
"""

STREAMING_DAILY_SERVICE_COUNTS_SQL = ACCEPTED_LINES_CTES + """
SELECT visit_date, service, count(*) AS visits
FROM accepted
WHERE visit_date IS NOT NULL AND loaded_ts < CAST(visit_date + INTERVAL 8 DAY AS TIMESTAMP)
GROUP BY visit_date, service
"""

STREAMING_SEGMENTS_SQL = ACCEPTED_LINES_CTES + f"""
SELECT student_id, term,
       CASE WHEN bool_or(service IS NOT DISTINCT FROM '{STUDY_SERVICE}')
                 AND bool_or(service IS DISTINCT FROM '{STUDY_SERVICE}') THEN 'Studying and Tutoring'
            WHEN bool_or(service IS DISTINCT FROM '{STUDY_SERVICE}') THEN 'Only Tutoring'
            ELSE 'Only Studying' END AS segment
FROM accepted GROUP BY student_id, term
"""

STREAMING_ACTIVE_STUDENTS_SQL = ACCEPTED_LINES_CTES + """,
files AS (SELECT source_file, count(*) AS lines, min(loaded_ts) AS first_ts FROM accepted GROUP BY source_file),
firsts AS (
  SELECT student_id, arg_min(f.source_file, (f.first_ts, f.source_file)) AS first_file
  FROM (SELECT DISTINCT student_id, source_file FROM accepted WHERE student_id IS NOT NULL) a
  JOIN files f USING (source_file)
  GROUP BY student_id
)
SELECT f.source_file, f.lines, CAST(count(s.student_id) AS BIGINT) AS new_students
FROM files f LEFT JOIN firsts s ON s.first_file = f.source_file
GROUP BY f.source_file, f.lines
"""

STREAMING_NO_SHOWS_SQL = ACCEPTED_LINES_CTES + f"""
SELECT DISTINCT student_id, visit_date, service FROM bookings b
WHERE student_id IS NOT NULL AND visit_date IS NOT NULL AND lower(trim(service)) <> lower('{STUDY_SERVICE}')
  AND NOT EXISTS (FROM accepted a WHERE a.student_id = b.student_id AND a.visit_date = b.visit_date AND a.service = b.service
                  AND loaded_ts < CAST(a.visit_date + INTERVAL 8 DAY AS TIMESTAMP))
"""
