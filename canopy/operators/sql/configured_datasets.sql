-- Requested biomes (trimmed) and whether they are known and have settings.
SELECT biome,
       bool_or(year IS NOT NULL)
       AND biome IN ('pampa', 'caatinga', 'mata_atlantica', 'pantanal', 'amazon', 'amazon_nf',
                     'cerrado', 'legal_amazon') AS configured
FROM (SELECT regexp_replace(biome, '^\s+|\s+$', '', 'g') AS biome, year FROM job_config) t
GROUP BY biome
