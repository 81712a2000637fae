WITH reported AS (
    SELECT date_trunc('quarter', loss_day)::DATE AS loss_quarter, amount,
        least(date_diff('quarter', loss_day, created_at::DATE), 12) AS development
    FROM silver
    WHERE amount IS NOT NULL AND created_at::DATE BETWEEN loss_day AND DATE '2024-12-31'
), cell AS (
    SELECT loss_quarter,
        unnest(generate_series(0, least(date_diff('quarter', loss_quarter, DATE '2024-12-31'), 12))) AS development
    FROM (SELECT DISTINCT loss_quarter FROM reported)
)
SELECT loss_quarter, development::INT AS development, count(amount) AS transactions,
    coalesce(sum(amount), 0) AS incremental_value,
    sum(incremental_value) OVER (PARTITION BY loss_quarter ORDER BY development) AS cumulative_value
FROM cell
LEFT JOIN reported USING (loss_quarter, development)
GROUP BY loss_quarter, development
