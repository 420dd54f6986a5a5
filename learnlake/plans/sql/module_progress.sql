-- Course and first-level sub-course completion per learner and batch from completed counts.
WITH roots AS (
  SELECT identifier AS courseid, hierarchy,
         coalesce(CASE WHEN json_type(hierarchy, '$.leafNodesCount') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(hierarchy, '$.leafNodesCount') AS INTEGER) END, 0) AS n
  FROM content_hierarchy
  WHERE json_valid(hierarchy) AND json_type(hierarchy) = 'OBJECT'
    AND lower(json_extract_string(hierarchy, '$.mimeType')) = 'application/vnd.learn.content-collection'
    AND lower(json_extract_string(hierarchy, '$.visibility')) = 'default' AND lower(json_extract_string(hierarchy, '$.contentType')) = 'course'
), kids AS (
  SELECT r.courseid, json_extract(r.hierarchy, '$.children[' || (i - 1) || ']') AS m
  FROM roots r, range(0 + 1, CAST(coalesce(json_array_length(r.hierarchy, '$.children'), 0) AS BIGINT) + 1) t(i)
), modules AS (
  SELECT courseid, json_extract_string(m, '$.identifier') AS module_id,
         coalesce(max(CASE WHEN json_type(m, '$.leafNodesCount') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(m, '$.leafNodesCount') AS INTEGER) END), 0) AS mn
  FROM kids
  WHERE lower(json_extract_string(m, '$.mimeType')) = 'application/vnd.learn.content-collection'
    AND lower(json_extract_string(m, '$.visibility')) = 'default' AND lower(json_extract_string(m, '$.contentType')) = 'course'
  GROUP BY ALL
), counts AS (
  SELECT user_id, context_id, activity_id, max(agg['completedCount']) AS done FROM activity_aggregates GROUP BY ALL
)
SELECT c.user_id AS userid, regexp_replace(c.context_id, '^cb:', '') AS batchid, r.courseid,
       CAST(CASE WHEN c.done IS NULL THEN NULL WHEN c.done >= r.n THEN 100 ELSE floor(100 * c.done / r.n) END AS INTEGER) AS course_pct,
       m.module_id,
       CAST(CASE WHEN mc.done IS NULL THEN NULL WHEN mc.done >= m.mn THEN 100 ELSE floor(100 * mc.done / m.mn) END AS INTEGER) AS module_pct
FROM counts c JOIN roots r ON r.courseid = c.activity_id
LEFT JOIN modules m ON m.courseid = r.courseid
LEFT JOIN counts mc ON mc.user_id = c.user_id AND mc.context_id = c.context_id AND mc.activity_id = m.module_id
