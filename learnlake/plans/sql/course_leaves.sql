-- Stored leaf list and count per course against the distinct childless nodes below the root.
WITH RECURSIVE walk(course_id, node, depth) AS (
  SELECT identifier, CAST(hierarchy AS JSON), 0 FROM content_hierarchy WHERE json_valid(hierarchy) AND json_type(hierarchy) = 'OBJECT'
  UNION ALL
  SELECT w.course_id, json_extract(w.node, '$.children[' || (i - 1) || ']'), w.depth + 1
  FROM walk w, range(1, CAST(coalesce(json_array_length(w.node, '$.children'), 0) AS BIGINT) + 1) r(i)
), actual AS (
  SELECT course_id, count(DISTINCT json_extract_string(node, '$.identifier')) AS n FROM walk
  WHERE depth >= 1 AND coalesce(json_array_length(node, '$.children'), 0) = 0 GROUP BY course_id
), roots AS (
  SELECT identifier AS course_id,
         coalesce(CASE WHEN json_type(hierarchy, '$.leafNodes') = 'ARRAY' THEN CAST(json_extract(hierarchy, '$.leafNodes') AS VARCHAR[]) END, []) AS leaf_nodes,
         coalesce(CASE WHEN json_type(hierarchy, '$.leafNodesCount') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(hierarchy, '$.leafNodesCount') AS INTEGER) END, 0) AS leaf_nodes_count
  FROM content_hierarchy WHERE json_valid(hierarchy) AND json_type(hierarchy) = 'OBJECT'
)
SELECT r.course_id, r.leaf_nodes, r.leaf_nodes_count, CAST(coalesce(a.n, 0) AS INTEGER) AS actual_leaves,
       r.leaf_nodes_count <> coalesce(a.n, 0) AS stale
FROM roots r LEFT JOIN actual a ON a.course_id = r.course_id
