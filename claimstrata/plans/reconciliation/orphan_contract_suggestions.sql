WITH known AS (
    SELECT DISTINCT source_system, contract_id FROM bronze_contract
), orphan AS (
    SELECT contract_source_system, contract_id FROM bronze_claim EXCEPT SELECT * FROM known
)
SELECT o.*, k.contract_id AS suggested_contract_id,
    count(*) OVER (PARTITION BY o.contract_source_system, o.contract_id) AS suggestions
FROM orphan o
JOIN known k ON k.source_system = o.contract_source_system
WHERE levenshtein(o.contract_id::VARCHAR, k.contract_id::VARCHAR) = 1
