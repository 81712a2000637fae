SELECT contract_source_system, contract_id,
    CASE WHEN contract_source_system IS NULL OR contract_id IS NULL THEN 'incomplete_key'
        WHEN EXISTS (
            FROM bronze_contract k
            WHERE k.contract_id = c.contract_id
                AND lower(trim(k.source_system, ' ')) = lower(trim(c.contract_source_system, ' '))
        ) THEN 'system_spelling'
        WHEN EXISTS (FROM bronze_contract k WHERE k.contract_id = c.contract_id) THEN 'other_system'
        ELSE 'unknown_id' END AS reason,
    count(*) AS claim_rows, sum(amount) AS total_amount, min(delivered_on) AS first_delivered_on
FROM bronze_claim c
WHERE NOT EXISTS (
    FROM bronze_contract k WHERE k.source_system = c.contract_source_system AND k.contract_id = c.contract_id)
GROUP BY contract_source_system, contract_id
