-- uses: checked_rows
WITH lagged AS (
    SELECT feed, strftime(delivery_date, '%Y-%m') AS delivery_month,
        len(failed_rules) = 0 AS is_clean, (delivery_date - service_date)::INTEGER AS days
    FROM checked_rows WHERE feed <> 'patients'
), months AS (
    SELECT feed, delivery_month, count(*) AS row_count,
        count(*) FILTER (NOT is_clean) AS rejected_rows,
        count(*) FILTER (is_clean AND days IS NULL) AS undated_rows,
        count(*) FILTER (is_clean AND days < 0) AS future_rows,
        count(*) FILTER (is_clean AND days > 30) AS late_rows,
        list(days ORDER BY days) FILTER (is_clean AND days >= 0) AS lags
    FROM lagged GROUP BY feed, delivery_month
)
SELECT * EXCLUDE (lags),
    lags[(len(lags) + 1) // 2] AS median_lag, lags[(95 * len(lags) + 99) // 100] AS p95_lag
FROM months
