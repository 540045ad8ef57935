-- Latest version of each uid and its number of distinct versions.
SELECT s.uid, s.biome, s.class_name, s.state, s.scene_id, s.image_date, s.area_km, s.srid,
       s.updated_at, s.geom, v.versions
FROM (SELECT DISTINCT ON (uid) * FROM yearly_deforestation ORDER BY uid, updated_at DESC) s
JOIN (SELECT uid, count(DISTINCT updated_at) AS versions FROM yearly_deforestation GROUP BY uid) v
  ON v.uid = s.uid
