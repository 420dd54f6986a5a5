-- One row per node occurrence of every parseable course tree.
WITH RECURSIVE walk(course_id, node, parent_id, depth, position, path, position_path) AS (
  SELECT identifier, CAST(hierarchy AS JSON), CAST(NULL AS VARCHAR), 0, 1, [json_extract_string(hierarchy, '$.identifier')], [1]
  FROM content_hierarchy WHERE json_valid(hierarchy) AND json_type(hierarchy) = 'OBJECT'
  UNION ALL
  SELECT w.course_id, c.child, json_extract_string(w.node, '$.identifier'), w.depth + 1, CAST(c.pos AS INTEGER),
         list_append(w.path, json_extract_string(c.child, '$.identifier')), list_append(w.position_path, CAST(c.pos AS INTEGER))
  FROM walk w, LATERAL (
    SELECT json_extract(w.node, '$.children[' || (i - 1) || ']') AS child, i AS pos
    FROM range(1, CAST(coalesce(json_array_length(w.node, '$.children'), 0) AS BIGINT) + 1) r(i)
  ) c
)
SELECT course_id, position_path, path, json_extract_string(node, '$.identifier') AS node_id, parent_id, depth, position,
       json_extract_string(node, '$.contentType') AS content_type, json_extract_string(node, '$.objectType') AS object_type,
       json_extract_string(node, '$.primaryCategory') AS primary_category, json_extract_string(node, '$.mimeType') AS mime_type,
       json_extract_string(node, '$.visibility') AS visibility,
       CASE WHEN json_type(node, '$.leafNodesCount') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(node, '$.leafNodesCount') AS INTEGER) END AS leaf_nodes_count,
       coalesce(json_array_length(node, '$.children'), 0) = 0 AS is_leaf
FROM walk
