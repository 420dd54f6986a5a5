-- Valid telemetry lines, one per message id (earliest arrival), as flat columns.
WITH valid AS (
  SELECT line, received_at FROM telemetry_lines
  WHERE json_valid(line) AND json_type(line) = 'OBJECT'
    AND json_type(line, '$.eid') = 'VARCHAR' AND coalesce(json_extract_string(line, '$.eid'), '') <> ''
    AND json_type(line, '$.mid') = 'VARCHAR' AND coalesce(json_extract_string(line, '$.mid'), '') <> ''
    AND json_type(line, '$.ets') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
), first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY json_extract_string(line, '$.mid') ORDER BY received_at) AS rn FROM valid)
  WHERE rn = 1
), ev AS (
  SELECT line, received_at, make_timestamp(CAST(CAST(json_extract(line, '$.ets') AS DOUBLE) AS BIGINT) * 1000) AS event_time FROM first
)
SELECT json_extract_string(line, '$.mid') AS mid, json_extract_string(line, '$.eid') AS eid, event_time, received_at,
       json_extract_string(line, '$.actor.id') AS actor_id, json_extract_string(line, '$.actor.type') AS actor_type,
       coalesce(json_extract_string(line, '$.uid'), json_extract_string(line, '$.actor.id')) AS user_id,
       json_extract_string(line, '$.object.id') AS object_id,
       NULLIF(json_extract_string(line, '$.object.rollup.l1'), '') AS course_id,
       coalesce(json_extract_string(line, '$.context.channel'), json_extract_string(line, '$.dimensions.channel')) AS channel,
       CAST(received_at AS TIMESTAMP) > event_time + INTERVAL 1 DAY AS late, line
FROM ev
