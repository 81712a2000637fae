SELECT *, lag(amount) OVER deliveries AS previous_amount,
    CASE WHEN row_number() OVER deliveries = 1 THEN 'new'
        WHEN amount IS NOT DISTINCT FROM previous_amount THEN 'unchanged'
        ELSE 'restated' END AS change_kind,
    (coalesce(amount, 0) - coalesce(previous_amount, 0))::DECIMAL(17, 5) AS movement
FROM (
    SELECT source_system, claim_id, contract_source_system, contract_id, delivered_on, max(amount) AS amount
    FROM bronze_claim
    WHERE source_system IS NOT NULL AND claim_id IS NOT NULL
        AND contract_source_system IS NOT NULL AND contract_id IS NOT NULL
    GROUP BY ALL
)
WINDOW deliveries AS (PARTITION BY source_system, claim_id, contract_source_system, contract_id ORDER BY delivered_on)
