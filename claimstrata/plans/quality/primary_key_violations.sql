SELECT 'bronze_claim' AS table_name, source_system, claim_id, contract_source_system, contract_id,
    count(*) AS key_rows, count(DISTINCT delivered_on) AS deliveries,
    count(DISTINCT (claim_type, date_of_loss, amount, creation_date)) AS variants
FROM bronze_claim
GROUP BY source_system, claim_id, contract_source_system, contract_id
HAVING count(*) > 1
UNION ALL
SELECT 'bronze_contract', source_system, NULL, NULL, contract_id, count(*), count(DISTINCT delivered_on),
    count(DISTINCT (contract_type, insured_period_from, insured_period_to, creation_date))
FROM bronze_contract
GROUP BY source_system, contract_id
HAVING count(*) > 1
