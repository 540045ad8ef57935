-- Clearing polygons per delivered-area size class (latest versions).
WITH cur AS (SELECT DISTINCT ON (uid) * FROM yearly_deforestation ORDER BY uid, updated_at DESC),
c AS (SELECT *, CAST(substr(class_name, 2, 4) AS INTEGER) AS year FROM cur
      WHERE regexp_full_match(class_name, 'd[0-9]{4}'))
SELECT biome, year,
       CASE WHEN area_km IS NULL THEN 'unknown'
            WHEN area_km < 0.0625 THEN '<0.0625'
            WHEN area_km < 0.25 THEN '0.0625-0.25'
            WHEN area_km < 1 THEN '0.25-1'
            WHEN area_km < 5 THEN '1-5'
            WHEN area_km < 10 THEN '5-10'
            WHEN area_km < 50 THEN '10-50'
            ELSE '>=50' END AS size_class,
       count(*) AS polygons, sum(coalesce(area_km, 0)) AS area_km
FROM c GROUP BY ALL
