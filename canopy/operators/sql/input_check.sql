-- Source rows of each configured biome's ingest year ('d' || year), repeats counted.
WITH rows AS (
  SELECT regexp_replace(biome, '^\s+|\s+$', '', 'g') AS biome, year
  FROM job_config WHERE year IS NOT NULL
), ok AS (
  SELECT biome, any_value(year) AS year FROM rows
  WHERE biome IN ('pampa', 'caatinga', 'mata_atlantica', 'pantanal', 'amazon', 'amazon_nf',
                  'cerrado', 'legal_amazon')
  GROUP BY biome
)
SELECT o.biome, o.year, count(s.uid) AS source_rows, count(s.uid) > 0 AS present
FROM ok o LEFT JOIN yearly_deforestation s
  ON s.biome = o.biome AND s.class_name = 'd' || CAST(o.year AS VARCHAR)
GROUP BY o.biome, o.year
