-- Attempts whose content is not an assessment node of the course tree they are recorded under.
WITH RECURSIVE walk(course_id, node) AS (
  SELECT identifier, CAST(hierarchy AS JSON) FROM content_hierarchy WHERE json_valid(hierarchy) AND json_type(hierarchy) = 'OBJECT'
  UNION ALL
  SELECT w.course_id, json_extract(w.node, '$.children[' || (i - 1) || ']')
  FROM walk w, range(1, CAST(coalesce(json_array_length(w.node, '$.children'), 0) AS BIGINT) + 1) r(i)
), nodes AS (
  SELECT DISTINCT course_id, json_extract_string(node, '$.identifier') AS content_id FROM walk
  WHERE json_extract_string(node, '$.contentType') = 'SelfAssess'
     OR (json_extract_string(node, '$.objectType') = 'QuestionSet'
         AND json_extract_string(node, '$.primaryCategory') IN ('Course Assessment', 'Practice Question Set'))
), parsed AS (
  SELECT DISTINCT identifier AS course_id FROM content_hierarchy WHERE json_valid(hierarchy) AND json_type(hierarchy) = 'OBJECT'
)
SELECT a.user_id, a.course_id, a.batch_id, a.content_id, a.attempt_id,
       CASE WHEN a.course_id IN (SELECT course_id FROM parsed) THEN 'not_in_tree' ELSE 'no_tree' END AS reason
FROM assessment_attempts a
WHERE NOT EXISTS (SELECT 1 FROM nodes n WHERE n.course_id = a.course_id AND n.content_id = a.content_id)
