-- Best score, max score, attempt count and attempt details written into course activity rows.
WITH per_content AS (
  SELECT user_id, course_id, batch_id, content_id,
         arg_max(struct_pack(s := total_score, m := total_max_score),
                 struct_pack(hs := total_score IS NOT NULL, s := total_score, ht := last_attempted_on IS NOT NULL, t := last_attempted_on, a := attempt_id)) AS best,
         count(*) AS n
  FROM assessment_attempts GROUP BY ALL
), entries AS (
  SELECT user_id, course_id, batch_id, 'score:' || content_id AS k, best.s AS v FROM per_content
  UNION ALL SELECT user_id, course_id, batch_id, 'max_score:' || content_id, best.m FROM per_content
  UNION ALL SELECT user_id, course_id, batch_id, 'attempts_count:' || content_id, CAST(n AS DOUBLE) FROM per_content
), new_metrics AS (
  SELECT user_id, course_id, 'cb:' || batch_id AS context_id, map_from_entries(list(struct_pack(k := k, v := v) ORDER BY k)) AS m
  FROM entries GROUP BY ALL
), details AS (
  SELECT user_id, course_id, 'cb:' || batch_id AS context_id,
         list(json_object('max_score', total_max_score, 'score', total_score, 'type', 'attempt_metrics', 'attempt_id', attempt_id,
                          'content_id', content_id, 'attempted_on', CAST(floor(epoch(last_attempted_on)) AS BIGINT))::VARCHAR
              ORDER BY CAST(floor(epoch(last_attempted_on)) AS BIGINT) NULLS FIRST, attempt_id) AS d
  FROM assessment_attempts GROUP BY ALL
)
SELECT a.activity_type, a.activity_id, a.user_id, a.context_id,
       map_from_entries(list_concat(
         list_filter(map_entries(coalesce(a.aggregates, MAP {})), lambda e: NOT list_contains(map_keys(n.m), e.key)),
         map_entries(n.m))) AS aggregates,
       d.d AS agg_details, a.agg
FROM activity_aggregates a
JOIN new_metrics n ON n.user_id = a.user_id AND n.course_id = a.activity_id AND n.context_id = a.context_id
JOIN details d ON d.user_id = a.user_id AND d.course_id = a.activity_id AND d.context_id = a.context_id
WHERE a.activity_type = 'Course'
