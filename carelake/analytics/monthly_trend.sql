-- uses: enriched_pairs
WITH months AS (
    SELECT month, date_trunc('month', claim_date) AS start, count(*) AS total_claims,
        sum(claim_amount) AS revenue
    FROM enriched_pairs WHERE claim_date IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT m.*, e.revenue AS earlier, date_diff('month', e.start, m.start) AS back
    FROM months m JOIN months e ON e.start <= m.start
)
SELECT month, total_claims, revenue AS total_revenue,
    revenue / sum(earlier) FILTER (back = 1) AS month_over_month,
    revenue / sum(earlier) FILTER (back = 12) AS year_over_year,
    sum(earlier) FILTER (back < 3) AS trailing_3m_revenue,
    sum(earlier) FILTER (back < month(start)) AS year_to_date_revenue
FROM compared GROUP BY month, total_claims, revenue
