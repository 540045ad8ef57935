-- Amazon's 2020 clearing rows (the job's defaults) in uid order.
SELECT uid, geom FROM yearly_deforestation
WHERE biome = 'amazon' AND class_name = 'd2020'
ORDER BY uid
