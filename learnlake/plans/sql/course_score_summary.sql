-- Learners, best rows, mean best percentage and full marks per course and content.
WITH best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, course_id, batch_id, content_id
              ORDER BY total_score DESC NULLS LAST, last_attempted_on DESC NULLS LAST, attempt_id DESC) AS rn
    FROM assessment_attempts) WHERE rn = 1 AND total_score IS NOT NULL AND total_max_score > 0
)
SELECT course_id, content_id, count(DISTINCT user_id) AS learners, count(*) AS enrolments,
       avg(100.0 * total_score / total_max_score) AS mean_pct,
       count(*) FILTER (WHERE total_score >= total_max_score) AS full_marks
FROM best GROUP BY course_id, content_id
