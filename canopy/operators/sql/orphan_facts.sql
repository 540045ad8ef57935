-- Fact rows whose period, zone link or class link is missing or names another dataset.
SELECT f.id_period, f.id_data_loi_loinames, f.id_data_class, f.gid_polygon,
       CASE WHEN p.id IS NULL THEN 'no_period'
            WHEN z.id IS NULL THEN 'no_zone_link'
            WHEN c.id IS NULL THEN 'no_class_link'
            ELSE 'dataset_mismatch' END AS problem
FROM features f
LEFT JOIN period p ON p.id = f.id_period
LEFT JOIN dataset_zone z ON z.id = f.id_data_loi_loinames
LEFT JOIN dataset_class c ON c.id = f.id_data_class
WHERE p.id IS NULL OR z.id IS NULL OR c.id IS NULL
   OR p.id_data <> z.id_data OR p.id_data <> c.id_data
