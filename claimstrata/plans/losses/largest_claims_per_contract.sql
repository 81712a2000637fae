SELECT contract_source_system_id,
    (row_number() OVER (
        PARTITION BY contract_source_system_id ORDER BY max(conformed_value) DESC, source_system_id))::INT AS place,
    source_system_id, max(conformed_value) AS claim_value
FROM silver_transaction
WHERE contract_source_system_id IS NOT NULL AND source_system_id IS NOT NULL
    AND isfinite(conformed_value) AND conformed_value > 0
GROUP BY contract_source_system_id, source_system_id
QUALIFY place <= 3
