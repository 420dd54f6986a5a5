-- Issued certificates of enrolments holding an invalid self-assessment attempt.
WITH bad AS (
  SELECT a.user_id, a.course_id, a.batch_id, count(*) AS invalid_attempts
  FROM assessment_attempts a JOIN content_catalog c ON c.identifier = a.content_id AND c.contenttype = 'SelfAssess'
  WHERE c.totalquestions IS NOT NULL AND coalesce(len(list_filter(a.question, lambda q: q.id IS NOT NULL)), 0) <> c.totalquestions
  GROUP BY ALL
), certs AS (
  SELECT userid, courseid, batchid, i, issued_certificates[i] AS c
  FROM user_enrolments, range(1, coalesce(len(issued_certificates), 0) + 1) r(i)
)
SELECT c.userid, c.courseid, c.batchid, CAST(c.i AS INTEGER) AS position, c.c['identifier'] AS certificate_id, b.invalid_attempts
FROM certs c JOIN bad b ON b.user_id = c.userid AND b.course_id = c.courseid AND b.batch_id = c.batchid
WHERE coalesce(c.c['identifier'], '') <> ''
