-- Exact distinct learners per course over the 1, 7 and 28 days that end with each day with events.
WITH parsed AS (
  SELECT received_at, line, CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN CAST(line AS JSON) END AS j FROM telemetry_lines
), once AS (
  SELECT j FROM parsed
  WHERE json_type(j, '$.mid') = 'VARCHAR' AND json_extract_string(j, '$.mid') <> '' AND json_type(j, '$.eid') = 'VARCHAR'
    AND json_extract_string(j, '$.eid') <> '' AND json_type(j, '$.ets') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
  QUALIFY row_number() OVER (PARTITION BY json_extract_string(j, '$.mid') ORDER BY received_at, line) = 1
), events AS (
  SELECT CAST(make_timestamp(CAST(CAST(json_extract(j, '$.ets') AS DOUBLE) AS BIGINT) * 1000) AS DATE) AS day,
         json_extract_string(j, '$.object.rollup.l1') AS course_id,
         coalesce(json_extract_string(j, '$.uid'), json_extract_string(j, '$.actor.id')) AS user_id
  FROM once
), used AS (
  SELECT * FROM events WHERE course_id <> '' AND user_id <> ''
), days AS (
  SELECT day, course_id, count(*) AS events FROM used GROUP BY ALL
)
SELECT d.day, d.course_id, any_value(d.events) AS events,
       count(DISTINCT u.user_id) FILTER (u.day = d.day) AS learners_1d,
       count(DISTINCT u.user_id) FILTER (u.day > d.day - 7) AS learners_7d,
       count(DISTINCT u.user_id) AS learners_28d
FROM days d JOIN used u ON u.course_id = d.course_id AND u.day <= d.day AND u.day > d.day - 28
GROUP BY d.day, d.course_id
