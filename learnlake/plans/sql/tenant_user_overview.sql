-- Users per root organisation by sign-in type, school, state and contact.
WITH locs AS (
  SELECT id, CASE WHEN json_valid(profilelocation) AND json_type(profilelocation) = 'ARRAY'
                  THEN from_json(profilelocation, '[{"id":"VARCHAR","type":"VARCHAR"}]') END AS l
  FROM user_accounts
), school AS (
  SELECT DISTINCT m.userid FROM user_memberships m JOIN organisations o ON o.id = m.organisationid AND o.organisationtype = '2'
  JOIN user_accounts u ON u.id = m.userid WHERE m.organisationid IS DISTINCT FROM u.rootorgid
), rows AS (
  SELECT u.rootorgid,
         u.rootorgid IN (SELECT id FROM organisations WHERE istenant AND suffix(slug, '-open')) AS self_signed,
         u.id IN (SELECT userid FROM school) AS with_school,
         ls.name IS NOT NULL AS with_state,
         (coalesce(trim(u.email), '') <> '' OR coalesce(trim(u.phone), '') <> '') AS with_contact
  FROM user_accounts u JOIN locs x ON x.id = u.id
  LEFT JOIN locations ls ON ls.id = list_filter(x.l, lambda e: lower(e.type) = 'state')[1].id AND ls.type = 'state'
)
SELECT r.rootorgid, o.orgname AS tenant_name, count(*) AS users, count(*) FILTER (WHERE self_signed) AS self_signed,
       count(*) FILTER (WHERE with_school) AS with_school, count(*) FILTER (WHERE with_state) AS with_state,
       count(*) FILTER (WHERE with_contact) AS with_contact
FROM rows r LEFT JOIN organisations o ON o.id = r.rootorgid GROUP BY r.rootorgid, o.orgname
