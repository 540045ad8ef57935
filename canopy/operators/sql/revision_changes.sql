-- Revisions per biome and year of the revised version, and what they changed.
WITH v AS (SELECT DISTINCT ON (uid, updated_at) uid, biome, class_name, area_km, updated_at,
                  md5(hex(geom)) AS h
           FROM yearly_deforestation),
p AS (SELECT *, lag(class_name) OVER w AS pc, lag(area_km) OVER w AS pa, lag(h) OVER w AS ph,
             lag(updated_at) OVER w AS pt
      FROM v WINDOW w AS (PARTITION BY uid ORDER BY updated_at))
SELECT biome, CAST(year(updated_at) AS INTEGER) AS year, count(*) AS revisions,
       count(*) FILTER (WHERE class_name IS DISTINCT FROM pc) AS class_changed,
       count(*) FILTER (WHERE area_km IS DISTINCT FROM pa) AS area_changed,
       count(*) FILTER (WHERE h IS DISTINCT FROM ph) AS shape_changed
FROM p WHERE pt IS NOT NULL
GROUP BY biome, year(updated_at)
