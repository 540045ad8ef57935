-- Row count, null keys and repeated keys of each catalog table.
SELECT 'dataset' AS "table", count(*) AS rows, count(*) - count(id) AS null_keys,
       count(id) - count(DISTINCT id) AS repeated_keys FROM dataset
UNION ALL SELECT 'period', count(*), count(*) - count(id), count(id) - count(DISTINCT id) FROM period
UNION ALL SELECT 'land_class', count(*), count(*) - count(id), count(id) - count(DISTINCT id) FROM land_class
UNION ALL SELECT 'dataset_class', count(*), count(*) - count(id), count(id) - count(DISTINCT id) FROM dataset_class
UNION ALL SELECT 'zone', count(*), count(*) - count(gid), count(gid) - count(DISTINCT gid) FROM zone
UNION ALL SELECT 'zone_layer', count(*), count(*) - count(id), count(id) - count(DISTINCT id) FROM zone_layer
UNION ALL SELECT 'dataset_zone', count(*), count(*) - count(id), count(id) - count(DISTINCT id) FROM dataset_zone
UNION ALL SELECT 'data_filter', count(*), count(*) - count(id), count(id) - count(DISTINCT id) FROM data_filter
