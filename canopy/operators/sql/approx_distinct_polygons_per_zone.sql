-- Rows and distinct pieces per period and zone link of the fact table.
SELECT id_period, id_data_loi_loinames, count(*) AS rows, count(DISTINCT gid_polygon) AS pieces
FROM features GROUP BY id_period, id_data_loi_loinames
