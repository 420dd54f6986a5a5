-- Consenting learners of every batch of a consent-requiring course, custodian users left out.
-- Contacts appear as stored: the registered run's key decrypts none of them.
WITH cohort AS (
  SELECT e.userid, e.courseid, e.batchid, u.rootorgid, concat_ws(' ', u.firstname, u.lastname) AS user_name, u.email, u.phone,
         c.channel AS course_channel
  FROM user_enrolments e
  JOIN course_batches b ON b.batchid = e.batchid AND b.courseid = e.courseid
  JOIN content_catalog c ON c.identifier = e.courseid AND c.status IN ('Live', 'Unlisted') AND c.userconsent = 'Yes'
  JOIN user_accounts u ON u.id = e.userid
  WHERE e.active AND coalesce(e.enrolled_date, try_strptime(NULLIF(trim(e.enrolleddate), ''), '%Y-%m-%d %H:%M:%S:%g%z'),
                               try_strptime(NULLIF(trim(e.enrolleddate), ''), '%Y-%m-%d')) IS NOT NULL
), consent AS (
  SELECT user_id, object_id, consumer_id, max(last_updated_on) AS consent_on FROM user_consents
  WHERE object_type = 'Collection' AND lower(status) = 'active' GROUP BY ALL
)
SELECT k.userid, k.courseid, k.batchid, k.user_name, k.email, k.phone, o.orgname AS org_name, c.consent_on
FROM cohort k
JOIN consent c ON c.user_id = k.userid AND c.object_id = k.courseid AND c.consumer_id = k.course_channel
LEFT JOIN organisations o ON o.id = k.rootorgid
WHERE k.rootorgid IS NULL OR k.rootorgid NOT IN (SELECT id FROM organisations WHERE istenant AND suffix(slug, '-open'))
