-- Best score, its max, attempt count and ordered attempt details per learner-content.
SELECT user_id, course_id, batch_id, content_id, max(total_score) AS best_score,
       arg_max_null(total_max_score, struct_pack(hs := total_score IS NOT NULL, s := total_score, ht := last_attempted_on IS NOT NULL, t := last_attempted_on, a := attempt_id)) AS max_score,
       count(*) AS attempts,
       list(json_object('max_score', total_max_score, 'score', total_score, 'type', 'attempt_metrics', 'attempt_id', attempt_id,
                        'content_id', content_id, 'attempted_on', CAST(floor(epoch(last_attempted_on)) AS BIGINT))::VARCHAR
            ORDER BY CAST(floor(epoch(last_attempted_on)) AS BIGINT) NULLS FIRST, attempt_id) AS details
FROM assessment_attempts GROUP BY ALL
