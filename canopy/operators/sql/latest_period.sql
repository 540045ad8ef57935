-- Largest period id and latest end date per dataset, each taken on its own.
SELECT id_data, max(id) AS max_id, max(end_date) AS max_end_date
FROM period
GROUP BY id_data
