-- What the users of each tenant did in each month.
WITH valid AS (
  SELECT line, received_at FROM telemetry_lines
  WHERE json_valid(line) AND json_type(line) = 'OBJECT'
    AND coalesce(json_extract_string(line, '$.eid'), '') <> '' AND coalesce(json_extract_string(line, '$.mid'), '') <> ''
    AND json_type(line, '$.ets') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
), ev AS (
  SELECT line FROM valid QUALIFY row_number() OVER (PARTITION BY json_extract_string(line, '$.mid') ORDER BY received_at) = 1
), plays AS (
  SELECT json_extract_string(line, '$.uid') AS id, make_timestamp(CAST(CAST(json_extract(line, '$.ets') AS DOUBLE) AS BIGINT) * 1000) AS t,
         coalesce(TRY_CAST(json_extract(line, '$.edata.time_spent') AS DOUBLE), 0) AS seconds
  FROM ev
  WHERE json_extract_string(line, '$.eid') = 'ME_WORKFLOW_SUMMARY' AND json_extract_string(line, '$.dimensions.mode') = 'play'
    AND json_extract_string(line, '$.dimensions.type') = 'content'
    AND json_extract_string(line, '$.dimensions.pdata.id') IN ('learn.app', 'learn.portal')
    AND len(list_filter(from_json(json_extract(line, '$.context.cdata'), '[{"id":"VARCHAR","type":"VARCHAR"}]'), lambda x: x.type = 'batch')) > 0
), records AS (
  SELECT id, coalesce(try_strptime(createddate, '%Y-%m-%d %H:%M:%S:%g%z')::TIMESTAMP, try_strptime(createddate, '%Y-%m-%d')) AS t, 'u' AS what, 0.0 AS seconds FROM user_accounts
  UNION ALL
  SELECT userid, coalesce(enrolled_date::TIMESTAMP, try_strptime(enrolleddate, '%Y-%m-%d %H:%M:%S:%g%z')::TIMESTAMP), 'e', 0 FROM user_enrolments
  UNION ALL
  SELECT userid, completedon::TIMESTAMP, 'c', 0 FROM user_enrolments
  UNION ALL
  SELECT userid, try_strptime(cert['lastIssuedOn'], '%Y-%m-%d'), 'i', 0
  FROM (SELECT userid, unnest(issued_certificates) AS cert FROM user_enrolments) WHERE coalesce(cert['identifier'], '') <> ''
  UNION ALL
  SELECT user_id, last_attempted_on::TIMESTAMP, 'a', 0 FROM assessment_attempts
  UNION ALL
  SELECT id, t, 'p', seconds FROM plays
)
SELECT rootorgid AS tenant, CAST(date_trunc('month', t) AS DATE) AS month,
       count(*) FILTER (what = 'u') AS new_users, count(*) FILTER (what = 'e') AS enrolments,
       count(*) FILTER (what = 'c') AS completions, count(*) FILTER (what = 'i') AS certificates,
       count(*) FILTER (what = 'a') AS attempts, count(DISTINCT r.id) FILTER (what IN ('a', 'p')) AS active_learners,
       sum(seconds) / 60 AS minutes
FROM records r JOIN user_accounts u ON u.id = r.id
WHERE t IS NOT NULL AND rootorgid IS NOT NULL GROUP BY ALL
