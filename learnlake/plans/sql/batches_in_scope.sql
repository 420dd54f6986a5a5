-- Batches still open as of 2025-01-01: no end day, or ending on or after the day before.
SELECT courseid, batchid,
       coalesce(CAST(start_date AS DATE), CAST(try_strptime(NULLIF(trim(startdate), ''), '%Y-%m-%d') AS DATE)) AS start_day,
       coalesce(CAST(end_date AS DATE), CAST(try_strptime(NULLIF(trim(enddate), ''), '%Y-%m-%d') AS DATE)) AS end_day
FROM course_batches
WHERE coalesce(CAST(end_date AS DATE), CAST(try_strptime(NULLIF(trim(enddate), ''), '%Y-%m-%d') AS DATE)) IS NULL
   OR coalesce(CAST(end_date AS DATE), CAST(try_strptime(NULLIF(trim(enddate), ''), '%Y-%m-%d') AS DATE)) >= DATE '2024-12-31'
