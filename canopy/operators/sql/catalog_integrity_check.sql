-- Rows holding each catalog reference and rows whose value matches no target row.
SELECT 'period.id_data' AS name, count(*) AS rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dataset d WHERE d.id = t.id_data)) AS dangling
FROM period t
UNION ALL SELECT 'dataset_class.id_data', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dataset d WHERE d.id = t.id_data))
FROM dataset_class t
UNION ALL SELECT 'dataset_zone.id_data', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dataset d WHERE d.id = t.id_data))
FROM dataset_zone t
UNION ALL SELECT 'data_filter.id_data', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dataset d WHERE d.id = t.id_data))
FROM data_filter t
UNION ALL SELECT 'dataset_class.id_class', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM land_class c WHERE c.id = t.id_class))
FROM dataset_class t
UNION ALL SELECT 'zone_layer.gid_loinames', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM zone z WHERE z.gid = t.gid_loinames))
FROM zone_layer t
UNION ALL SELECT 'dataset_zone.id_loi_loinames', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM zone_layer z WHERE z.id = t.id_loi_loinames))
FROM dataset_zone t
