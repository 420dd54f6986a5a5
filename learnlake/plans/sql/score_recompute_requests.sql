-- One recompute request per learner, batch and content with invalid (non-rejected) attempts.
WITH bad AS (
  SELECT a.user_id, a.course_id, a.batch_id, a.content_id, a.attempt_id
  FROM assessment_attempts a JOIN content_catalog c ON c.identifier = a.content_id AND c.contenttype = 'SelfAssess'
  WHERE c.totalquestions IS NOT NULL AND coalesce(len(list_filter(a.question, lambda q: q.id IS NOT NULL)), 0) <> c.totalquestions
), listed AS (
  SELECT user_id, course_id, batch_id, content_id, list_sort(list(attempt_id)) AS attempt_ids FROM bad GROUP BY ALL
)
SELECT l.user_id, l.course_id, l.batch_id, l.content_id, l.attempt_ids,
       (SELECT count(*) FROM assessment_attempts a WHERE a.user_id = l.user_id AND a.course_id = l.course_id
          AND a.batch_id = l.batch_id AND a.content_id = l.content_id AND NOT list_contains(l.attempt_ids, a.attempt_id)) AS remaining,
       md5(l.user_id || '_' || l.course_id || '_' || l.batch_id || '_' || l.content_id) AS message_id
FROM listed l
