-- Work items per configured biome: distinct years x distinct layers, each year with the period
-- of the biome's dataset ending on 31 July of that year. Assumes a biome's rows agree on
-- settings when it is requested more than once.
WITH rows AS (
  SELECT regexp_replace(biome, '^\s+|\s+$', '', 'g') AS biome, years, lois
  FROM job_config WHERE year IS NOT NULL
), ok AS (
  SELECT biome, any_value(years) AS years, any_value(lois) AS lois FROM rows
  WHERE biome IN ('pampa', 'caatinga', 'mata_atlantica', 'pantanal', 'amazon', 'amazon_nf',
                  'cerrado', 'legal_amazon')
  GROUP BY biome
), lookup AS (
  SELECT k.biome, min(d.id) AS id_data FROM ok k
  JOIN dataset d ON d.name ILIKE 'PRODES ' || upper(k.biome) GROUP BY k.biome
), y AS (SELECT DISTINCT biome, unnest(years) AS year FROM ok),
l AS (SELECT DISTINCT biome, unnest(lois) AS id_loi FROM ok)
SELECT y.biome, y.year, CAST(l.id_loi AS INTEGER) AS id_loi, p.id AS id_period
FROM y JOIN l ON l.biome = y.biome
JOIN lookup k ON k.biome = y.biome
JOIN period p ON p.id_data = k.id_data AND p.end_date = make_date(y.year, 7, 31)
