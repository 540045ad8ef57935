-- Biome-years with clearing rows newer than the last recorded ingest run.
WITH last AS (
  SELECT biome, year, max(run_ts) AS last_run FROM control WHERE stage = 'ingest'
  GROUP BY biome, year
), rows AS (
  SELECT biome, CAST(substr(class_name, 2, 4) AS INTEGER) AS year, updated_at
  FROM yearly_deforestation WHERE regexp_full_match(class_name, 'd[0-9]{4}')
)
SELECT r.biome, r.year,
       count(*) FILTER (WHERE l.last_run IS NULL OR r.updated_at > l.last_run) AS new_rows,
       max(l.last_run) AS last_run
FROM rows r LEFT JOIN last l ON l.biome = r.biome AND l.year = r.year
GROUP BY r.biome, r.year
HAVING count(*) FILTER (WHERE l.last_run IS NULL OR r.updated_at > l.last_run) > 0
