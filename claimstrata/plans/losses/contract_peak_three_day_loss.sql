SELECT *
FROM (
    SELECT contract_source_system_id, loss_day AS span_start,
        sum(amount) OVER span AS span_value, count(*) OVER span AS transactions
    FROM silver
    WHERE contract_source_system_id IS NOT NULL AND loss_day IS NOT NULL AND amount > 0
    WINDOW span AS (
        PARTITION BY contract_source_system_id ORDER BY loss_day
        RANGE BETWEEN CURRENT ROW AND INTERVAL 2 DAYS FOLLOWING)
)
QUALIFY row_number() OVER (PARTITION BY contract_source_system_id ORDER BY span_value DESC, span_start) = 1
