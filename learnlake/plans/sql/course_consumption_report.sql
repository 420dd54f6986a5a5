-- Minutes played per event day, course and batch with names and decoded status.
WITH valid AS (
  SELECT line, received_at FROM telemetry_lines
  WHERE json_valid(line) AND json_type(line) = 'OBJECT'
    AND coalesce(json_extract_string(line, '$.eid'), '') <> '' AND coalesce(json_extract_string(line, '$.mid'), '') <> ''
    AND json_type(line, '$.ets') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
), ev AS (
  SELECT line FROM (SELECT *, row_number() OVER (PARTITION BY json_extract_string(line, '$.mid') ORDER BY received_at) AS rn FROM valid)
  WHERE rn = 1 AND json_extract_string(line, '$.eid') = 'ME_WORKFLOW_SUMMARY'
    AND json_extract_string(line, '$.dimensions.pdata.id') IN ('learn.app', 'learn.portal')
    AND json_extract_string(line, '$.dimensions.type') = 'content' AND json_extract_string(line, '$.dimensions.mode') = 'play'
), plays AS (
  SELECT CAST(make_timestamp(CAST(CAST(json_extract(line, '$.ets') AS DOUBLE) AS BIGINT) * 1000) AS DATE) AS day,
         json_extract_string(line, '$.object.rollup.l1') AS courseid,
         list_filter(from_json(json_extract(line, '$.context.cdata'), '[{"id":"VARCHAR","type":"VARCHAR"}]'), lambda x: x.type = 'batch') AS b,
         CASE WHEN json_type(line, '$.edata.time_spent') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(line, '$.edata.time_spent') AS DOUBLE) END AS spent
  FROM ev
), m AS (
  SELECT day, courseid, b[1].id AS batchid, sum(spent) / 60.0 AS minutes FROM plays WHERE len(b) > 0 GROUP BY ALL
)
SELECT m.day, m.courseid, m.batchid, m.minutes, coalesce(c.name, 'unknown') AS course_name, coalesce(bt.name, 'unknown') AS batch_name,
       CASE bt.status WHEN 0 THEN 'Upcoming' WHEN 1 THEN 'Ongoing' WHEN 2 THEN 'Expired' ELSE 'unknown' END AS batch_status
FROM m LEFT JOIN content_catalog c ON c.identifier = m.courseid
LEFT JOIN course_batches bt ON bt.courseid = m.courseid AND bt.batchid = m.batchid
