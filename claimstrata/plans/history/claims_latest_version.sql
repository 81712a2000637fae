SELECT *, min(delivered_on) OVER same_claim AS first_delivered_on, count(*) OVER same_claim AS key_rows
FROM bronze_claim
WHERE source_system IS NOT NULL AND claim_id IS NOT NULL
    AND contract_source_system IS NOT NULL AND contract_id IS NOT NULL
WINDOW same_claim AS (PARTITION BY source_system, claim_id, contract_source_system, contract_id)
QUALIFY 1 = row_number() OVER (
    same_claim ORDER BY delivered_on DESC, amount DESC NULLS LAST, claim_type DESC NULLS LAST,
        date_of_loss DESC NULLS LAST, creation_date DESC NULLS LAST)
