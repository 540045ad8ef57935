-- Source rows of class exactly 'd2020' (the job's default year).
SELECT uid, biome, geom FROM yearly_deforestation WHERE class_name = 'd2020'
