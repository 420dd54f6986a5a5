-- The five live courses most often taken together with a learner's own.
WITH taken AS (
  SELECT DISTINCT userid, courseid FROM user_enrolments
), sizes AS (
  SELECT courseid, count(*) AS n FROM taken GROUP BY courseid
), close AS (
  SELECT a.courseid AS own, b.courseid AS other, count(*) / sqrt(CAST(any_value(m.n) AS DOUBLE) * any_value(n.n)) AS closeness
  FROM taken a JOIN taken b ON a.userid = b.userid AND a.courseid <> b.courseid
  JOIN sizes m ON m.courseid = a.courseid JOIN sizes n ON n.courseid = b.courseid
  WHERE b.courseid IN (SELECT identifier FROM content_catalog WHERE contenttype = 'Course' AND status = 'Live')
  GROUP BY a.courseid, b.courseid
), scored AS (
  SELECT t.userid, c.other AS courseid, sum(c.closeness) AS score
  FROM taken t JOIN close c ON c.own = t.courseid ANTI JOIN taken x ON x.userid = t.userid AND x.courseid = c.other
  GROUP BY t.userid, c.other
)
SELECT userid, CAST(row_number() OVER (PARTITION BY userid ORDER BY round(score, 6) DESC, courseid) AS INTEGER) AS rank, courseid, score
FROM scored QUALIFY rank <= 5
