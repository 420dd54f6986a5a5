-- Best attempt per learner, course, batch and content: highest score (null lowest),
-- then later attempt time (null last), then larger attempt id.
SELECT user_id, course_id, batch_id, content_id, attempt_id, total_score, total_max_score, grand_total,
       last_attempted_on, attempts
FROM (
  SELECT *, row_number() OVER w AS rn, count(*) OVER (PARTITION BY user_id, course_id, batch_id, content_id) AS attempts
  FROM assessment_attempts
  WINDOW w AS (PARTITION BY user_id, course_id, batch_id, content_id
               ORDER BY total_score DESC NULLS LAST, last_attempted_on DESC NULLS LAST, attempt_id DESC)
) WHERE rn = 1
