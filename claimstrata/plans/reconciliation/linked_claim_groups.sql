WITH RECURSIVE link AS (
    SELECT a.claim_id, b.claim_id AS other
    FROM claim a JOIN claim b USING (contract_source_system, contract_id, claim_number)
    WHERE claim_number <> '' AND a.claim_id <> b.claim_id
    UNION
    SELECT a.claim_id, b.claim_id
    FROM claim a JOIN claim b USING (contract_source_system, contract_id, loss_day, amount)
    WHERE amount <> 0 AND a.claim_id <> b.claim_id
), reachable AS (
    SELECT claim_id, claim_id AS member FROM bronze_claim WHERE claim_id IS NOT NULL
    UNION
    SELECT reachable.claim_id, link.other FROM reachable JOIN link ON link.claim_id = reachable.member
)
SELECT claim_id, min(member) AS group_id, count(*) AS group_size
FROM reachable
GROUP BY claim_id
