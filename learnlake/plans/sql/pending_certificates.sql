-- Completed, uncertified enrolments in batches whose templates mention .svg.
SELECT e.userid, e.courseid, e.batchid, md5(e.userid || '_' || e.courseid || '_' || e.batchid) AS message_id
FROM user_enrolments e
WHERE e.completedon IS NOT NULL
  AND coalesce(len(e.certificates), 0) = 0 AND coalesce(len(e.issued_certificates), 0) = 0
  AND EXISTS (SELECT 1 FROM course_batches b WHERE b.batchid = e.batchid
              AND contains(lower(to_json(b.cert_templates)::VARCHAR), '.svg'))
