-- Distinct valid events per UTC day and type, with their learners and first and last time.
WITH parsed AS (
  SELECT line, received_at, CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN CAST(line AS JSON) END AS j FROM telemetry_lines
), valid AS (
  SELECT line, received_at, j, json_extract_string(j, '$.mid') AS mid, CAST(json_extract(j, '$.ets') AS DOUBLE) AS ets FROM parsed
  WHERE json_type(j, '$.mid') = 'VARCHAR' AND json_extract_string(j, '$.mid') <> '' AND json_type(j, '$.eid') = 'VARCHAR'
    AND json_extract_string(j, '$.eid') <> '' AND json_type(j, '$.ets') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
), once AS (
  SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY mid ORDER BY received_at, line) = 1
), events AS (
  SELECT json_extract_string(j, '$.eid') AS eid, make_timestamp(CAST(ets AS BIGINT) * 1000) AS time,
         nullif(coalesce(json_extract_string(j, '$.uid'), json_extract_string(j, '$.actor.id')), '') AS user_id
  FROM once
)
SELECT CAST(time AS DATE) AS day, eid, count(*) AS events, count(DISTINCT user_id) AS learners, min(time) AS first_event, max(time) AS last_event
FROM events GROUP BY ALL
