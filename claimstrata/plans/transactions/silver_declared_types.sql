SELECT contract_source_system, contract_source_system_id, source_system_id, transaction_type, transaction_direction,
    amount AS conformed_value, loss_day AS business_date, created_at AS creation_date, system_timestamp, nse_id
FROM silver
