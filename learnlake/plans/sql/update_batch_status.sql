-- Batches whose status moves as of 2025-01-01 in UTC+05:30.
WITH d AS (
  SELECT courseid, batchid, status AS old_status,
         coalesce(CAST(start_date + INTERVAL 330 MINUTE AS DATE), CAST(try_strptime(NULLIF(trim(startdate), ''), '%Y-%m-%d') AS DATE)) AS start_day,
         coalesce(CAST(end_date + INTERVAL 330 MINUTE AS DATE), CAST(try_strptime(NULLIF(trim(enddate), ''), '%Y-%m-%d') AS DATE)) AS end_day,
         coalesce(CAST(enrollment_enddate + INTERVAL 330 MINUTE AS DATE), CAST(try_strptime(NULLIF(trim(enrollmentenddate), ''), '%Y-%m-%d') AS DATE)) AS given
  FROM course_batches
), s AS (
  SELECT *, CASE WHEN end_day IS NOT NULL AND DATE '2025-01-01' > end_day THEN 2
                 WHEN start_day IS NOT NULL AND DATE '2025-01-01' >= start_day THEN 1 ELSE old_status END AS new_status
  FROM d
)
SELECT courseid, batchid, old_status, new_status, start_day, end_day,
       coalesce(given, CAST(end_day - INTERVAL 1 DAY AS DATE)) AS enrolment_deadline
FROM s WHERE new_status IS DISTINCT FROM old_status
