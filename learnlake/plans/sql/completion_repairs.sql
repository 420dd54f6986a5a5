-- Finished enrolments without a completion date: status 2, completed at last play capped at the batch end day.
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
  SELECT user_id, course_id, batch_id, max(t) AS last_activity FROM plays
  WHERE coalesce(user_id, '') <> '' AND coalesce(course_id, '') <> '' AND coalesce(batch_id, '') <> '' GROUP BY ALL
), roots AS (
  SELECT identifier AS courseid,
         coalesce(CASE WHEN json_type(hierarchy, '$.leafNodes') = 'ARRAY' THEN CAST(json_extract(hierarchy, '$.leafNodes') AS VARCHAR[]) END, []) AS leaves,
         coalesce(CASE WHEN json_type(hierarchy, '$.leafNodesCount') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(hierarchy, '$.leafNodesCount') AS INTEGER) END, 0) AS n
  FROM content_hierarchy WHERE json_valid(hierarchy) AND json_type(hierarchy) = 'OBJECT'
), finished AS (
  SELECT e.userid, e.courseid, e.batchid
  FROM (SELECT e.*, map_from_entries(list_filter(map_entries(e.contentstatus), lambda x: list_contains(r.leaves, x.key))) AS pruned, r.n
        FROM user_enrolments e JOIN roots r ON r.courseid = e.courseid WHERE e.completedon IS NULL) e
  WHERE cardinality(pruned) > 0 AND len(list_filter(map_values(pruned), lambda v: v = 2)) = n
), ends AS (
  SELECT courseid, batchid, max(coalesce(CAST(end_date AS DATE), CAST(try_strptime(NULLIF(trim(enddate), ''), '%Y-%m-%d') AS DATE))) AS end_day
  FROM course_batches GROUP BY ALL
)
SELECT f.userid, f.courseid, f.batchid, 2 AS status,
       CASE WHEN x.end_day IS NULL THEN b.last_activity ELSE least(b.last_activity, CAST(x.end_day AS TIMESTAMP)) END AS completedon
FROM finished f JOIN bounds b ON b.user_id = f.userid AND b.course_id = f.courseid AND b.batch_id = f.batchid
LEFT JOIN ends x ON x.courseid = f.courseid AND x.batchid = f.batchid
