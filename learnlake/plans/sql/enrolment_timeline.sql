-- Monthly enrolments (typed date, else legacy text) and completions per course.
WITH e AS (
  SELECT courseid,
         CAST(date_trunc('month', coalesce(enrolled_date,
              try_strptime(NULLIF(trim(enrolleddate), ''), '%Y-%m-%d %H:%M:%S:%g%z'))) AS DATE) AS m_enrol,
         CAST(date_trunc('month', completedon) AS DATE) AS m_done
  FROM user_enrolments
), u AS (
  SELECT courseid, m_enrol AS month, 1 AS e, 0 AS c FROM e WHERE m_enrol IS NOT NULL
  UNION ALL
  SELECT courseid, m_done, 0, 1 FROM e WHERE m_done IS NOT NULL
)
SELECT courseid, month, CAST(sum(e) AS BIGINT) AS enrolled, CAST(sum(c) AS BIGINT) AS completed FROM u GROUP BY courseid, month
