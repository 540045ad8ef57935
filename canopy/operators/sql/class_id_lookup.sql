-- Class-link id of class 'deforestation' for each configured biome's dataset.
WITH ok AS (
  SELECT DISTINCT regexp_replace(biome, '^\s+|\s+$', '', 'g') AS biome
  FROM job_config WHERE year IS NOT NULL
), lookup AS (
  SELECT k.biome, min(d.id) AS id_data
  FROM ok k JOIN dataset d ON d.name ILIKE 'PRODES ' || upper(k.biome)
  WHERE k.biome IN ('pampa', 'caatinga', 'mata_atlantica', 'pantanal', 'amazon', 'amazon_nf',
                    'cerrado', 'legal_amazon')
  GROUP BY k.biome
)
SELECT l.biome, dc.id AS id_data_class
FROM lookup l
JOIN dataset_class dc ON dc.id_data = l.id_data
JOIN land_class c ON c.id = dc.id_class AND c.name = 'deforestation'
