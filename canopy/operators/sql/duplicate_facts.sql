-- Fact keys held by two or more rows, and whether all copies are equal in every column.
SELECT id_period, id_data_loi_loinames, id_data_class, gid_polygon, count(*) AS copies,
       count(DISTINCT coalesce(hex(geom), '-') || '|' || CAST(created_at AS VARCHAR)) = 1
         AS identical
FROM features
GROUP BY id_period, id_data_loi_loinames, id_data_class, gid_polygon
HAVING count(*) >= 2
