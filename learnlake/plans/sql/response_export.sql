-- One row per attempt and question of the export cohort, with readable responses.
WITH cohort AS (
  SELECT e.userid, e.courseid, e.batchid, u.rootorgid, concat_ws(' ', u.firstname, u.lastname) AS user_name
  FROM user_enrolments e
  JOIN course_batches b ON b.batchid = e.batchid AND b.courseid = e.courseid
  JOIN content_catalog c ON c.identifier = e.courseid AND c.status IN ('Live', 'Unlisted')
  JOIN user_accounts u ON u.id = e.userid
  WHERE e.active AND coalesce(e.enrolled_date, try_strptime(NULLIF(trim(e.enrolleddate), ''), '%Y-%m-%d %H:%M:%S:%g%z'),
                               try_strptime(NULLIF(trim(e.enrolleddate), ''), '%Y-%m-%d')) IS NOT NULL
), rows AS (
  SELECT k.userid, k.courseid, k.batchid, a.content_id, a.attempt_id, k.user_name, o.orgname AS org_name, cc.name AS content_name,
         a.last_attempted_on, a.total_score, a.total_max_score, i, CASE WHEN i IS NOT NULL THEN a.question[i] END AS q
  FROM assessment_attempts a
  JOIN cohort k ON k.userid = a.user_id AND k.courseid = a.course_id AND k.batchid = a.batch_id
  LEFT JOIN organisations o ON o.id = k.rootorgid
  LEFT JOIN content_catalog cc ON cc.identifier = a.content_id
  LEFT JOIN LATERAL (SELECT unnest(range(1, CAST(coalesce(len(a.question), 0) AS BIGINT) + 1)) AS i) r ON true
)
SELECT userid, courseid, batchid, content_id, attempt_id, CAST(i AS INTEGER) AS position, user_name, org_name, content_name,
       last_attempted_on, q.id AS question_id, q.type AS question_type, q.title, q.description, CAST(round(CAST(CAST(q.duration AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS duration,
       q.score, q.max_score,
       replace(replace(replace(to_json(q.resvalues)::VARCHAR, '\n', ''), '\', ''), '"', '''') AS response,
       replace(replace(replace(to_json(q.params)::VARCHAR, '\n', ''), '\', ''), '"', '''') AS options,
       total_score, total_max_score
FROM rows
