-- Active enrolments of every batch of a live or unlisted course, requested by the system.
SELECT e.userid, e.courseid, e.batchid, u.rootorgid,
       coalesce(e.enrolled_date, try_strptime(NULLIF(trim(e.enrolleddate), ''), '%Y-%m-%d %H:%M:%S:%g%z'),
                try_strptime(NULLIF(trim(e.enrolleddate), ''), '%Y-%m-%d')) AS enrolled_on
FROM user_enrolments e
JOIN course_batches b ON b.batchid = e.batchid AND b.courseid = e.courseid
JOIN content_catalog c ON c.identifier = e.courseid AND c.status IN ('Live', 'Unlisted')
JOIN user_accounts u ON u.id = e.userid
WHERE e.active AND coalesce(e.enrolled_date, try_strptime(NULLIF(trim(e.enrolleddate), ''), '%Y-%m-%d %H:%M:%S:%g%z'),
                             try_strptime(NULLIF(trim(e.enrolleddate), ''), '%Y-%m-%d')) IS NOT NULL
