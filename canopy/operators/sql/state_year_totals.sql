-- Clearing polygons and delivered area per state and mapping year (latest versions).
WITH cur AS (SELECT DISTINCT ON (uid) * FROM yearly_deforestation ORDER BY uid, updated_at DESC),
c AS (SELECT *, CAST(substr(class_name, 2, 4) AS INTEGER) AS year FROM cur
      WHERE regexp_full_match(class_name, 'd[0-9]{4}'))
SELECT state, year, count(*) AS polygons, sum(coalesce(area_km, 0)) AS reported_km2,
       count(DISTINCT biome) AS biomes
FROM c GROUP BY state, year
