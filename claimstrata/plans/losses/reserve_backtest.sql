WITH reported AS (
    SELECT transaction_type, date_trunc('quarter', loss_day)::DATE AS loss_quarter, amount,
        least(date_diff('quarter', loss_day, created_at::DATE), 12) AS development,
        least(date_diff('quarter', loss_day, DATE '2023-12-31'), 12) AS age,
        created_at::DATE <= DATE '2023-12-31' AS known_then
    FROM silver
    WHERE amount IS NOT NULL AND created_at::DATE BETWEEN loss_day AND DATE '2024-12-31'
), ladder AS (
    SELECT transaction_type, step,
        coalesce(sum(amount) FILTER (development <= step + 1), 0)::DOUBLE
            / nullif(sum(amount) FILTER (development <= step), 0)::DOUBLE AS factor
    FROM (SELECT *, unnest(range(age)) AS step FROM reported WHERE known_then)
    GROUP BY transaction_type, step
)
SELECT transaction_type, loss_quarter, reported_then, expected_now, reported_now,
    reported_now::DOUBLE / nullif(expected_now, 0) AS actual_to_expected
FROM (
    SELECT *, reported_then::DOUBLE * (
        SELECT coalesce(product(factor), 1) FROM ladder
        WHERE ladder.transaction_type = q.transaction_type AND step BETWEEN q.age AND q.age + 3) AS expected_now
    FROM (
        SELECT transaction_type, loss_quarter, age, sum(amount) FILTER (known_then) AS reported_then,
            sum(amount) AS reported_now
        FROM reported
        GROUP BY ALL
    ) q
    WHERE reported_then IS NOT NULL
)
