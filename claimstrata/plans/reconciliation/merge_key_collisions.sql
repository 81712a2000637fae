SELECT source_system_id, contract_source_system_id, count(DISTINCT claim_id) AS claim_ids,
    min(claim_id) AS least_claim_id, max(claim_id) AS greatest_claim_id, min(delivered_on) AS first_delivered_on,
    claim_ids - count(DISTINCT claim_id) FILTER (in_first_delivery) AS shadowed_ids
FROM (
    SELECT c.claim_number AS source_system_id, k.contract_id AS contract_source_system_id, c.claim_id, c.delivered_on,
        c.delivered_on = min(c.delivered_on) OVER (PARTITION BY c.claim_number, k.contract_id) AS in_first_delivery
    FROM claim c
    LEFT JOIN bronze_contract k ON k.source_system = c.contract_source_system AND k.contract_id = c.contract_id
    WHERE c.claim_id IS NOT NULL
)
GROUP BY source_system_id, contract_source_system_id
HAVING claim_ids > 1
