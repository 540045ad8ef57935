-- Dataset of each configured known biome by the name convention 'PRODES ' || BIOME (ILIKE).
WITH ok AS (
  SELECT DISTINCT regexp_replace(biome, '^\s+|\s+$', '', 'g') AS biome
  FROM job_config WHERE year IS NOT NULL
), known AS (
  SELECT biome FROM ok
  WHERE biome IN ('pampa', 'caatinga', 'mata_atlantica', 'pantanal', 'amazon', 'amazon_nf',
                  'cerrado', 'legal_amazon')
)
SELECT k.biome, min(d.id) AS id_data, CAST(count(d.id) AS INTEGER) AS matches
FROM known k LEFT JOIN dataset d ON d.name ILIKE 'PRODES ' || upper(k.biome)
GROUP BY k.biome
