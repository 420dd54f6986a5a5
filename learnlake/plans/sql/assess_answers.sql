-- ASSESS events on a course from the de-duplicated telemetry.
WITH valid AS (
  SELECT line, received_at FROM telemetry_lines
  WHERE json_valid(line) AND json_type(line) = 'OBJECT'
    AND coalesce(json_extract_string(line, '$.eid'), '') <> '' AND coalesce(json_extract_string(line, '$.mid'), '') <> ''
    AND json_type(line, '$.ets') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
), ev AS (
  SELECT line FROM (SELECT *, row_number() OVER (PARTITION BY json_extract_string(line, '$.mid') ORDER BY received_at) AS rn FROM valid)
  WHERE rn = 1 AND json_extract_string(line, '$.eid') = 'ASSESS'
    AND coalesce(json_extract_string(line, '$.object.rollup.l1'), '') <> ''
)
SELECT json_extract_string(line, '$.mid') AS mid,
       CASE WHEN json_extract_string(line, '$.actor.type') = 'User' THEN json_extract_string(line, '$.actor.id') ELSE '' END AS user_id,
       json_extract_string(line, '$.object.rollup.l1') AS course_id, json_extract_string(line, '$.object.id') AS content_id,
       coalesce(list_filter(from_json(json_extract(line, '$.context.cdata'), '[{"id":"VARCHAR","type":"VARCHAR"}]'),
                            lambda x: lower(x.type) = 'attemptid')[1].id, '') AS attempt_id,
       json_extract_string(line, '$.edata.item.id') AS question_id,
       CASE WHEN json_type(line, '$.edata.score') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(line, '$.edata.score') AS DOUBLE) END AS score,
       CASE WHEN json_type(line, '$.edata.duration') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(line, '$.edata.duration') AS DOUBLE) END AS duration,
       make_timestamp(CAST(CAST(json_extract(line, '$.ets') AS DOUBLE) AS BIGINT) * 1000) AS answered_at
FROM ev
