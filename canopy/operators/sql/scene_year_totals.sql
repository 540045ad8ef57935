-- Clearing polygons and delivered area per biome, scene and mapping year (latest versions),
-- with the scene's share of its biome-year's polygons.
WITH cur AS (SELECT DISTINCT ON (uid) * FROM yearly_deforestation ORDER BY uid, updated_at DESC),
c AS (SELECT *, CAST(substr(class_name, 2, 4) AS INTEGER) AS year FROM cur
      WHERE regexp_full_match(class_name, 'd[0-9]{4}')),
per AS (SELECT biome, scene_id, year, count(*) AS polygons,
               sum(coalesce(area_km, 0)) AS reported_km2
        FROM c GROUP BY biome, scene_id, year)
SELECT biome, scene_id, year, polygons, reported_km2,
       CAST(polygons AS DOUBLE) / sum(polygons) OVER (PARTITION BY biome, year) AS share
FROM per
