SELECT delivered_on, source_system, count(*) AS claim_rows, coalesce(sum(amount), 0) AS claim_amount,
    sum(greatest(matches, 1))::BIGINT AS transaction_rows,
    coalesce(sum(amount * greatest(matches, 1)), 0) AS transaction_amount,
    count(*) FILTER (matches > 1) AS multiplied_rows,
    count(*) FILTER (matches = 0) AS no_contract_rows,
    count(*) FILTER (NOT has_digest) AS no_digest_rows
FROM (
    SELECT *,
        (SELECT count(*) FROM bronze_contract k
            WHERE k.source_system = c.contract_source_system AND k.contract_id = c.contract_id) AS matches,
        EXISTS (FROM bronze_nse_id d WHERE d.claim_id = c.claim_id) AS has_digest
    FROM bronze_claim c
)
GROUP BY delivered_on, source_system
