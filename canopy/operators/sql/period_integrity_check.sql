-- Issue of each period against the previous one of its dataset (by end date, then id).
WITH p AS (
  SELECT *, lag(end_date) OVER (PARTITION BY id_data ORDER BY end_date, id) AS prev_end,
         count(*) OVER (PARTITION BY id_data, end_date) AS ends
  FROM period
)
SELECT id, id_data, start_date, end_date,
       CASE WHEN start_date >= end_date THEN 'inverted'
            WHEN ends > 1 THEN 'same_end'
            WHEN prev_end IS NULL THEN 'ok'
            WHEN start_date > prev_end THEN 'gap'
            WHEN start_date < prev_end THEN 'overlap'
            ELSE 'ok' END AS issue
FROM p
