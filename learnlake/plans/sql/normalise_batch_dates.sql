-- Typed batch dates, else yyyy-MM-dd text at 00:00 UTC, with conflicts between the two.
WITH p AS (
  SELECT courseid, batchid, start_date, end_date, enrollment_enddate,
         CAST(try_strptime(NULLIF(trim(startdate), ''), '%Y-%m-%d') AS DATE) AS s_txt,
         CAST(try_strptime(NULLIF(trim(enddate), ''), '%Y-%m-%d') AS DATE) AS e_txt,
         CAST(try_strptime(NULLIF(trim(enrollmentenddate), ''), '%Y-%m-%d') AS DATE) AS n_txt
  FROM course_batches
)
SELECT courseid, batchid,
       coalesce(start_date, CAST(s_txt AS TIMESTAMPTZ)) AS start_at,
       coalesce(end_date, CAST(e_txt AS TIMESTAMPTZ)) AS end_at,
       coalesce(enrollment_enddate, CAST(n_txt AS TIMESTAMPTZ)) AS enrolment_end_at,
       coalesce(enrollment_enddate, CAST(n_txt AS TIMESTAMPTZ), coalesce(end_date, CAST(e_txt AS TIMESTAMPTZ)) - INTERVAL 1 DAY) AS enrolment_deadline,
       CAST((start_date IS NOT NULL AND s_txt IS NOT NULL AND s_txt <> CAST(start_date AS DATE))::INT
          + (end_date IS NOT NULL AND e_txt IS NOT NULL AND e_txt <> CAST(end_date AS DATE))::INT
          + (enrollment_enddate IS NOT NULL AND n_txt IS NOT NULL AND n_txt <> CAST(enrollment_enddate AS DATE))::INT AS INTEGER) AS conflicts
FROM p
