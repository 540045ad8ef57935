-- Version history per uid with chained validity intervals.
WITH v AS (SELECT DISTINCT ON (uid, updated_at) * FROM yearly_deforestation)
SELECT uid, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY uid ORDER BY updated_at) AS valid_to,
       lead(updated_at) OVER (PARTITION BY uid ORDER BY updated_at) IS NULL AS is_current,
       class_name, area_km, geom
FROM v
