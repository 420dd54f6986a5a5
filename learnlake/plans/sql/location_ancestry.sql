-- Every location resolved up its parent chain, stopping before a repeated row.
WITH RECURSIVE chain(start_id, start_type, cur_id, cur_type, cur_name, cur_parent, steps, seen) AS (
  SELECT id, type, id, type, name, parentid, 0, [id] FROM locations
  UNION ALL
  SELECT c.start_id, c.start_type, l.id, l.type, l.name, l.parentid, c.steps + 1, list_append(c.seen, l.id)
  FROM chain c JOIN locations l ON l.id = c.cur_parent
  WHERE NOT list_contains(c.seen, l.id)
), lvl AS (
  SELECT start_id,
         arg_min(cur_id, steps) FILTER (WHERE cur_type = 'state') AS state_id, arg_min(cur_name, steps) FILTER (WHERE cur_type = 'state') AS state_name,
         arg_min(cur_id, steps) FILTER (WHERE cur_type = 'district') AS district_id, arg_min(cur_name, steps) FILTER (WHERE cur_type = 'district') AS district_name,
         arg_min(cur_id, steps) FILTER (WHERE cur_type = 'block') AS block_id, arg_min(cur_name, steps) FILTER (WHERE cur_type = 'block') AS block_name,
         arg_min(cur_id, steps) FILTER (WHERE cur_type = 'cluster') AS cluster_id, arg_min(cur_name, steps) FILTER (WHERE cur_type = 'cluster') AS cluster_name,
         CAST(max(steps) AS INTEGER) AS depth, arg_max(cur_id, steps) AS root_id,
         coalesce(arg_max(cur_type, steps) = 'state' AND arg_max(cur_parent IS NULL, steps), false) AS complete,
         any_value(start_type) AS type
  FROM chain GROUP BY start_id
)
SELECT start_id AS id, type, state_id, state_name, district_id, district_name, block_id, block_name,
       cluster_id, cluster_name, depth, root_id, complete
FROM lvl
