-- Per enrolment and stored leaf the highest status from the stored map, attempts (2) and plays (1), and the completion that follows.
WITH valid AS (
  SELECT line, received_at FROM telemetry_lines
  WHERE json_valid(line) AND json_type(line) = 'OBJECT'
    AND coalesce(json_extract_string(line, '$.eid'), '') <> '' AND coalesce(json_extract_string(line, '$.mid'), '') <> ''
    AND json_type(line, '$.ets') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
), ev AS (
  SELECT line FROM (SELECT *, row_number() OVER (PARTITION BY json_extract_string(line, '$.mid') ORDER BY received_at) AS rn FROM valid)
  WHERE rn = 1 AND json_extract_string(line, '$.eid') = 'ME_WORKFLOW_SUMMARY' AND json_extract_string(line, '$.dimensions.mode') = 'play'
), used AS (
  SELECT userid, courseid, batchid, leaf, max(status) AS status, max(t) AS t FROM (
    SELECT json_extract_string(line, '$.uid') AS userid, json_extract_string(line, '$.object.rollup.l1') AS courseid,
           list_filter(from_json(json_extract(line, '$.context.cdata'), '[{"id":"VARCHAR","type":"VARCHAR"}]'), lambda x: x.type = 'batch')[1].id AS batchid,
           json_extract_string(line, '$.object.id') AS leaf, 1 AS status,
           make_timestamp(CAST(CAST(json_extract(line, '$.ets') AS DOUBLE) AS BIGINT) * 1000)::TIMESTAMPTZ AS t
    FROM ev
    UNION ALL
    SELECT user_id, course_id, batch_id, content_id, 2, last_attempted_on::TIMESTAMPTZ FROM assessment_attempts
  ) GROUP BY ALL
), roots AS (
  SELECT identifier AS courseid, CAST(json_extract(hierarchy, '$.leafNodes') AS VARCHAR[]) AS leaves,
         coalesce(CASE WHEN json_type(hierarchy, '$.leafNodesCount') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(hierarchy, '$.leafNodesCount') AS INTEGER) END, 0) AS n
  FROM content_hierarchy WHERE json_valid(hierarchy) AND json_type(hierarchy) = 'OBJECT' AND json_type(hierarchy, '$.leafNodes') = 'ARRAY'
), leaf_status AS (
  SELECT l.userid, l.courseid, l.batchid, l.leaf, greatest(l.contentstatus[l.leaf], u.status) AS status, u.t
  FROM (SELECT e.userid, e.courseid, e.batchid, e.contentstatus, unnest(list_distinct(r.leaves)) AS leaf FROM user_enrolments e JOIN roots r USING (courseid)) l
  LEFT JOIN used u ON u.userid = l.userid AND u.courseid = l.courseid AND u.batchid = l.batchid AND u.leaf = l.leaf
), rebuilt AS (
  SELECT userid, courseid, batchid, map_from_entries(list({'k': leaf, 'v': status})) AS contentstatus, count(*) FILTER (status = 2) AS done, max(t) AS latest
  FROM leaf_status WHERE status > 0 GROUP BY ALL
), ends AS (
  SELECT courseid, batchid, max(coalesce(CAST(end_date AS DATE), CAST(try_strptime(NULLIF(trim(enddate), ''), '%Y-%m-%d') AS DATE)))::TIMESTAMPTZ AS day
  FROM course_batches GROUP BY ALL
)
SELECT e.userid, e.courseid, e.batchid, coalesce(b.contentstatus, MAP {}) AS contentstatus, CAST(coalesce(b.done, 0) AS INTEGER) AS done,
       CAST(CASE WHEN coalesce(b.done, 0) >= r.n THEN 100 ELSE (200 * coalesce(b.done, 0) + r.n) // (2 * r.n) END AS INTEGER) AS completion_pct,
       coalesce(e.completedon, CASE WHEN r.n > 0 AND b.done = r.n AND b.latest IS NOT NULL THEN least(b.latest, coalesce(x.day, b.latest)) END) AS completedon
FROM user_enrolments e JOIN roots r USING (courseid)
LEFT JOIN rebuilt b ON b.userid = e.userid AND b.courseid = e.courseid AND b.batchid = e.batchid
LEFT JOIN ends x ON x.courseid = e.courseid AND x.batchid = e.batchid
