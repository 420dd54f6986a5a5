-- Completion of every enrolment against the course root's stored leaf count.
WITH roots AS (
  SELECT identifier AS courseid,
         coalesce(CASE WHEN json_type(hierarchy, '$.leafNodesCount') IN ('BIGINT', 'UBIGINT')
                       THEN CAST(json_extract(hierarchy, '$.leafNodesCount') AS INTEGER) END, 0) AS n
  FROM content_hierarchy WHERE json_valid(hierarchy) AND json_type(hierarchy) = 'OBJECT'
), rows AS (
  SELECT e.userid, e.courseid, e.batchid, e.contentstatus,
         coalesce(len(list_filter(map_values(e.contentstatus), lambda v: v = 2)), 0) AS c, coalesce(r.n, 0) AS n
  FROM user_enrolments e LEFT JOIN roots r ON r.courseid = e.courseid
)
SELECT userid, courseid, batchid, CAST(c AS INTEGER) AS done, CAST(n AS INTEGER) AS leaves,
       CAST(CASE WHEN contentstatus IS NULL THEN 0 WHEN c >= n THEN 100 ELSE (200 * c + n) // (2 * n) END AS INTEGER) AS completion_pct
FROM rows
