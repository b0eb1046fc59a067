-- uses: valid_procedures
WITH placed AS (
    SELECT procedure_code, delivery_date - procedure_date AS days,
        date_trunc('week', procedure_date)::DATE - unnest([0, 7, 14, 21]) AS window_start
    FROM valid_procedures WHERE procedure_date <= delivery_date
)
SELECT window_start, window_start + 28 AS window_end, procedure_code,
    count(*) FILTER (days <= 30) AS on_time_procedures,
    count(*) FILTER (days > 30) AS late_procedures
FROM placed GROUP BY window_start, procedure_code
