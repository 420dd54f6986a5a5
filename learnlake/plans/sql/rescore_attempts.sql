-- Self-assessment attempts rebuilt from telemetry: the last answer to each question counts.
WITH valid AS (
  SELECT line, received_at FROM telemetry_lines
  WHERE json_valid(line) AND json_type(line) = 'OBJECT'
    AND coalesce(json_extract_string(line, '$.eid'), '') <> '' AND coalesce(json_extract_string(line, '$.mid'), '') <> ''
    AND json_type(line, '$.ets') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
), ev AS (
  SELECT line, json_extract_string(line, '$.mid') AS mid, CAST(json_extract(line, '$.ets') AS DOUBLE) AS ets
  FROM valid QUALIFY row_number() OVER (PARTITION BY json_extract_string(line, '$.mid') ORDER BY received_at) = 1
), answers AS (
  SELECT mid, make_timestamp(CAST(ets AS BIGINT) * 1000) AS answered_at,
         CASE WHEN json_extract_string(line, '$.actor.type') = 'User' THEN json_extract_string(line, '$.actor.id') ELSE '' END AS user_id,
         json_extract_string(line, '$.object.rollup.l1') AS course_id, json_extract_string(line, '$.object.id') AS content_id,
         coalesce(list_filter(from_json(json_extract(line, '$.context.cdata'), '[{"id":"VARCHAR","type":"VARCHAR"}]'),
                              lambda x: lower(x.type) = 'attemptid')[1].id, '') AS attempt,
         json_extract_string(line, '$.edata.item.id') AS question_id,
         coalesce(TRY_CAST(json_extract(line, '$.edata.score') AS DOUBLE), 0) AS score,
         coalesce(TRY_CAST(json_extract(line, '$.edata.item.maxscore') AS DOUBLE), 0) AS max_score
  FROM ev WHERE json_extract_string(line, '$.eid') = 'ASSESS'
), routed AS (
  SELECT a.user_id, a.course_id, e.batchid AS batch_id, a.content_id,
         CASE WHEN attempt = '' THEN md5(content_id || course_id || user_id || e.batchid) ELSE attempt END AS attempt_id,
         question_id, answered_at, mid, score, max_score
  FROM answers a
  JOIN content_catalog c ON c.identifier = a.content_id AND c.contenttype = 'SelfAssess'
  JOIN user_enrolments e ON e.userid = a.user_id AND e.courseid = a.course_id AND e.active AND e.enrolleddate IS NOT NULL
  WHERE a.course_id <> ''
), last_answers AS (
  SELECT * FROM routed
  QUALIFY row_number() OVER (PARTITION BY user_id, course_id, batch_id, content_id, attempt_id, question_id ORDER BY answered_at DESC, mid DESC) = 1
)
SELECT user_id, course_id, batch_id, content_id, attempt_id, count(*) AS questions, sum(score) AS total_score,
       sum(max_score) AS total_max_score, max(answered_at) AS last_attempted_on
FROM last_answers GROUP BY ALL
