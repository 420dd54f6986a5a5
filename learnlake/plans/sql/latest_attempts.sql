-- Latest attempt per learner, course, batch and content.
SELECT user_id, course_id, batch_id, content_id, attempt_id, total_score, total_max_score, last_attempted_on
FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, course_id, batch_id, content_id
                               ORDER BY last_attempted_on DESC NULLS LAST, total_score DESC NULLS LAST, attempt_id DESC) AS rn
  FROM assessment_attempts
) WHERE rn = 1
