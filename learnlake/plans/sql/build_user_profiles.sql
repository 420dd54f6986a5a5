-- One wide profile row per user account.
WITH locs AS (
  SELECT id, CASE WHEN json_valid(profilelocation) AND json_type(profilelocation) = 'ARRAY'
                  THEN from_json(profilelocation, '[{"id":"VARCHAR","type":"VARCHAR"}]') END AS l,
         CASE WHEN json_valid(profileusertypes) AND json_type(profileusertypes) = 'ARRAY'
              THEN from_json(profileusertypes, '[{"type":"VARCHAR","subType":"VARCHAR"}]') END AS ut
  FROM user_accounts
), custodian AS (
  SELECT DISTINCT id FROM organisations WHERE istenant AND suffix(slug, '-open')
), school AS (
  SELECT m.userid, min(m.organisationid) AS schoolid
  FROM user_memberships m JOIN organisations o ON o.id = m.organisationid AND o.organisationtype = '2'
  JOIN user_accounts u ON u.id = m.userid
  WHERE m.organisationid IS DISTINCT FROM u.rootorgid
  GROUP BY m.userid
)
SELECT u.id AS userid, u.firstname, u.lastname, u.rootorgid, ro.orgname,
       CASE WHEN u.rootorgid IN (SELECT id FROM custodian) THEN 'Self-Signed-In' ELSE 'Validated' END AS signin_type,
       ls.name AS state, ld.name AS district, lb.name AS block, lc.name AS cluster,
       coalesce(array_to_string(list_filter(list_filter(list_transform(x.ut, lambda e: e.type), lambda v: coalesce(v, '') <> ''), lambda v, i: list_position(list_filter(list_transform(x.ut, lambda e: e.type), lambda w: coalesce(w, '') <> ''), v) = i), ','), '') AS usertype,
       coalesce(array_to_string(list_filter(list_filter(list_transform(x.ut, lambda e: e.subType), lambda v: coalesce(v, '') <> ''), lambda v, i: list_position(list_filter(list_transform(x.ut, lambda e: e.subType), lambda w: coalesce(w, '') <> ''), v) = i), ','), '') AS usersubtype,
       u.framework['board'][1] AS board, u.framework['medium'] AS medium, u.framework['subject'] AS subject,
       u.framework['gradeLevel'] AS grade,
       s.schoolid, regexp_replace(so.orgname, '([\[\]])', '\\\1', 'g') AS schoolname, so.externalid AS schooludisecode
FROM user_accounts u JOIN locs x ON x.id = u.id
LEFT JOIN organisations ro ON ro.id = u.rootorgid
LEFT JOIN locations ls ON ls.id = list_filter(x.l, lambda e: lower(e.type) = 'state')[1].id AND ls.type = 'state'
LEFT JOIN locations ld ON ld.id = list_filter(x.l, lambda e: lower(e.type) = 'district')[1].id AND ld.type = 'district'
LEFT JOIN locations lb ON lb.id = list_filter(x.l, lambda e: lower(e.type) = 'block')[1].id AND lb.type = 'block'
LEFT JOIN locations lc ON lc.id = list_filter(x.l, lambda e: lower(e.type) = 'cluster')[1].id AND lc.type = 'cluster'
LEFT JOIN school s ON s.userid = u.id
LEFT JOIN organisations so ON so.id = s.schoolid
