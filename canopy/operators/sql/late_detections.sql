-- Late, early and undated clearing polygons per biome and mapping year (latest versions).
WITH cur AS (SELECT DISTINCT ON (uid) * FROM yearly_deforestation ORDER BY uid, updated_at DESC),
c AS (SELECT *, CAST(substr(class_name, 2, 4) AS INTEGER) AS year FROM cur
      WHERE regexp_full_match(class_name, 'd[0-9]{4}'))
SELECT biome, year, count(*) AS polygons,
       count(*) FILTER (WHERE image_date > make_date(year, 7, 31)) AS late,
       count(*) FILTER (WHERE image_date <= make_date(year - 1, 7, 31)) AS early,
       count(*) FILTER (WHERE image_date IS NULL) AS undated,
       CAST(count(*) FILTER (WHERE image_date > make_date(year, 7, 31)) AS DOUBLE) / count(*)
         AS late_share
FROM c GROUP BY biome, year
