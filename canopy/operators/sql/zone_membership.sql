-- Zones enabled for each configured biome's dataset in its layers, one row per link.
WITH rows AS (
  SELECT regexp_replace(biome, '^\s+|\s+$', '', 'g') AS biome, lois
  FROM job_config WHERE year IS NOT NULL
), ok AS (
  SELECT biome, any_value(lois) AS lois FROM rows
  WHERE biome IN ('pampa', 'caatinga', 'mata_atlantica', 'pantanal', 'amazon', 'amazon_nf',
                  'cerrado', 'legal_amazon')
  GROUP BY biome
), lookup AS (
  SELECT k.biome, min(d.id) AS id_data FROM ok k
  JOIN dataset d ON d.name ILIKE 'PRODES ' || upper(k.biome) GROUP BY k.biome
), l AS (SELECT DISTINCT biome, unnest(lois) AS id_loi FROM ok)
SELECT l.biome, zl.id_loi, dz.id AS id_data_loi_loinames, z.gid
FROM l JOIN lookup k ON k.biome = l.biome
JOIN dataset_zone dz ON dz.id_data = k.id_data
JOIN zone_layer zl ON zl.id = dz.id_loi_loinames AND zl.id_loi = l.id_loi
JOIN zone z ON z.gid = zl.gid_loinames
