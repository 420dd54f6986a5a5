-- Users with no membership outside their root organisation.
SELECT u.id AS userid, u.rootorgid, (SELECT count(*) FROM user_memberships m WHERE m.userid = u.id) AS memberships
FROM user_accounts u
WHERE NOT EXISTS (SELECT 1 FROM user_memberships m WHERE m.userid = u.id AND m.organisationid IS DISTINCT FROM u.rootorgid)
