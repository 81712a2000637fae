SELECT contract_source_system_id, source_system_id, loss_day AS business_date, coalesce(amount, 0) AS loss_value,
    sum(loss_value) OVER (days RANGE UNBOUNDED PRECEDING) AS loss_to_date,
    sum(loss_value) OVER (days RANGE INTERVAL 364 DAYS PRECEDING) AS trailing_year_loss
FROM silver
WHERE contract_source_system_id IS NOT NULL AND loss_day IS NOT NULL
WINDOW days AS (PARTITION BY contract_source_system_id ORDER BY loss_day)
