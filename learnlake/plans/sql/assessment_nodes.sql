-- Distinct assessment nodes per course with the number of paths reaching each and the least depth.
WITH RECURSIVE walk(course_id, node, depth) AS (
  SELECT identifier, CAST(hierarchy AS JSON), 0 FROM content_hierarchy WHERE json_valid(hierarchy) AND json_type(hierarchy) = 'OBJECT'
  UNION ALL
  SELECT w.course_id, json_extract(w.node, '$.children[' || (i - 1) || ']'), w.depth + 1
  FROM walk w, range(1, CAST(coalesce(json_array_length(w.node, '$.children'), 0) AS BIGINT) + 1) r(i)
)
SELECT course_id, json_extract_string(node, '$.identifier') AS node_id, count(*) AS occurrences, CAST(min(depth) AS INTEGER) AS min_depth
FROM walk
WHERE json_extract_string(node, '$.contentType') = 'SelfAssess'
   OR (json_extract_string(node, '$.objectType') = 'QuestionSet'
       AND json_extract_string(node, '$.primaryCategory') IN ('Course Assessment', 'Practice Question Set'))
GROUP BY ALL
