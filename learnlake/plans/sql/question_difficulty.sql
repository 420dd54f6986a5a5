-- Item analysis over every answered question element (repeats count).
WITH q AS (
  SELECT content_id, user_id, unnest(question) AS e FROM assessment_attempts WHERE question IS NOT NULL
)
SELECT content_id, e.id AS question_id, count(*) AS answers, count(DISTINCT user_id) AS learners,
       sum(e.score) AS score_sum, sum(e.max_score) AS max_sum,
       CASE WHEN sum(e.max_score) > 0 THEN sum(e.score) / sum(e.max_score) END AS earned,
       avg(e.duration) AS mean_duration
FROM q WHERE e.id IS NOT NULL
GROUP BY content_id, e.id
