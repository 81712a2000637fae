SELECT c.claim_id, c.contract_source_system, c.contract_id, k.contract_id AS contract_source_system_id
FROM bronze_claim c
LEFT JOIN bronze_contract k ON k.source_system = c.contract_source_system AND k.contract_id = c.contract_id
