-- Per course: active enrolments, certified split and attempts-needed buckets.
WITH counted AS (
  SELECT e.* FROM user_enrolments e
  WHERE e.active AND EXISTS (SELECT 1 FROM course_batches b WHERE b.courseid = e.courseid AND b.batchid = e.batchid)
), most AS (
  SELECT user_id, course_id, batch_id, max(n) AS most FROM (
    SELECT user_id, course_id, batch_id, content_id, count(*) AS n FROM assessment_attempts GROUP BY ALL) GROUP BY ALL
), rows AS (
  SELECT c.courseid, (coalesce(len(c.certificates), 0) > 0 OR coalesce(len(c.issued_certificates), 0) > 0) AS cert, m.most
  FROM counted c LEFT JOIN most m ON m.user_id = c.userid AND m.course_id = c.courseid AND m.batch_id = c.batchid
)
SELECT courseid, (SELECT count(*) FROM course_batches b WHERE b.courseid = r.courseid) AS batches,
       count(*) AS enrolments, count(*) FILTER (WHERE cert) AS certified, count(*) FILTER (WHERE NOT cert) AS not_certified,
       count(*) FILTER (WHERE cert AND most = 1) AS one_attempt, count(*) FILTER (WHERE cert AND most = 2) AS two_attempts,
       count(*) FILTER (WHERE cert AND most = 3) AS three_attempts, count(*) FILTER (WHERE cert AND most > 3) AS more_attempts
FROM rows r GROUP BY courseid
