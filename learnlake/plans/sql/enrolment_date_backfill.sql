-- Blank enrolment dates filled from the first play, floored at the batch start.
WITH valid AS (
  SELECT line, received_at FROM telemetry_lines
  WHERE json_valid(line) AND json_type(line) = 'OBJECT'
    AND coalesce(json_extract_string(line, '$.eid'), '') <> '' AND coalesce(json_extract_string(line, '$.mid'), '') <> ''
    AND json_type(line, '$.ets') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
), ev AS (
  SELECT line FROM (SELECT *, row_number() OVER (PARTITION BY json_extract_string(line, '$.mid') ORDER BY received_at) AS rn FROM valid)
  WHERE rn = 1 AND json_extract_string(line, '$.eid') = 'ME_WORKFLOW_SUMMARY' AND json_extract_string(line, '$.dimensions.mode') = 'play'
), plays AS (
  SELECT json_extract_string(line, '$.uid') AS user_id, json_extract_string(line, '$.object.rollup.l1') AS course_id,
         list_filter(from_json(json_extract(line, '$.context.cdata'), '[{"id":"VARCHAR","type":"VARCHAR"}]'), lambda x: x.type = 'batch')[1].id AS batch_id,
         make_timestamp(CAST(CAST(json_extract(line, '$.ets') AS DOUBLE) AS BIGINT) * 1000) AS t
  FROM ev
), bounds AS (
  SELECT user_id, course_id, batch_id, min(t) AS first_activity FROM plays
  WHERE coalesce(user_id, '') <> '' AND coalesce(course_id, '') <> '' AND coalesce(batch_id, '') <> '' GROUP BY ALL
), rows AS (
  SELECT e.userid, e.courseid, e.batchid, e.active,
         CAST(coalesce(b.start_date, CAST(CAST(try_strptime(NULLIF(trim(b.startdate), ''), '%Y-%m-%d') AS DATE) AS TIMESTAMPTZ)) AS TIMESTAMP) AS start,
         f.first_activity
  FROM user_enrolments e JOIN course_batches b ON b.batchid = e.batchid
  LEFT JOIN bounds f ON f.user_id = e.userid AND f.course_id = e.courseid AND f.batch_id = e.batchid
  WHERE e.enrolled_date IS NULL AND coalesce(e.enrolleddate, '') = ''
)
SELECT userid, courseid, batchid, greatest(first_activity, start) AS enrolled_date, coalesce(active, true) AS active
FROM rows WHERE coalesce(first_activity, start) IS NOT NULL
