WITH reported AS (
    SELECT transaction_type, date_trunc('quarter', loss_day)::DATE AS loss_quarter, amount,
        least(date_diff('quarter', loss_day, created_at::DATE), 12) AS development,
        least(date_diff('quarter', loss_day, DATE '2024-12-31'), 12) AS age
    FROM silver
    WHERE amount IS NOT NULL AND created_at::DATE BETWEEN loss_day AND DATE '2024-12-31'
), ladder AS (
    SELECT transaction_type, step,
        (sum(amount) FILTER (development <= step + 1))::DOUBLE
            / nullif(sum(amount) FILTER (development <= step), 0)::DOUBLE AS factor
    FROM (SELECT *, unnest(range(age)) AS step FROM reported)
    GROUP BY transaction_type, step
)
SELECT transaction_type, loss_quarter, reported_value, development_factor,
    reported_value::DOUBLE * development_factor AS ultimate_value
FROM (
    SELECT *,
        (SELECT coalesce(product(factor), 1) FROM ladder
            WHERE ladder.transaction_type = q.transaction_type AND step >= q.age) AS development_factor
    FROM (SELECT transaction_type, loss_quarter, age, sum(amount) AS reported_value FROM reported GROUP BY ALL) q
)
