-- Numbered active schools per slug with district and optional block.
WITH ids AS (
  SELECT o.slug, o.id AS school_id, o.orgname AS school_name, o.channel, o.externalid,
         unnest(from_json(o.orglocation, '[{"id":"VARCHAR","type":"VARCHAR"}]')).id AS loc_id
  FROM organisations o
  WHERE o.status = 1 AND o.slug IS NOT NULL AND json_valid(o.orglocation) AND json_type(o.orglocation) = 'ARRAY'
), located AS (
  SELECT i.*, l.type AS loc_type, l.name AS loc_name FROM ids i JOIN locations l ON l.id = i.loc_id
), districts AS (
  SELECT DISTINCT slug, school_id, school_name, channel, externalid, loc_id AS district_id, loc_name AS district_name
  FROM located WHERE loc_type = 'district'
), blocks AS (
  SELECT DISTINCT school_id, loc_id AS block_id, loc_name AS block_name FROM located WHERE loc_type = 'block'
)
SELECT d.slug, CAST(row_number() OVER (PARTITION BY d.slug ORDER BY d.district_name NULLS FIRST, d.school_id NULLS FIRST, b.block_id NULLS FIRST) AS INTEGER) AS index,
       d.school_id, d.school_name, d.channel, d.district_id, d.district_name, b.block_id, b.block_name, d.externalid
FROM districts d LEFT JOIN blocks b ON b.school_id = d.school_id
