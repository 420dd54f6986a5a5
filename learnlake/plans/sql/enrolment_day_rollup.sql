-- Enrolments per UTC enrolment day, course, batch, status and active flag.
SELECT CAST(coalesce(enrolled_date,
            try_strptime(NULLIF(trim(enrolleddate), ''), '%Y-%m-%d %H:%M:%S:%g%z'),
            try_strptime(NULLIF(trim(enrolleddate), ''), '%Y-%m-%d')) AS DATE) AS day,
       courseid, batchid, status, active, count(*) AS enrolments
FROM user_enrolments GROUP BY ALL
