-- Distinct dataset-layer pairs reachable through the dataset's zone links.
SELECT DISTINCT dz.id_data, zl.id_loi
FROM dataset_zone dz JOIN zone_layer zl ON zl.id = dz.id_loi_loinames
