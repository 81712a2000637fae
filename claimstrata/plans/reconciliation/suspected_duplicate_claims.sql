WITH entry AS (
    SELECT DISTINCT contract_source_system, contract_id, amount, loss_day AS date_of_loss, claim_id
    FROM claim
    WHERE amount <> 0
)
SELECT own.*, count(DISTINCT other.claim_id) AS other_ids, min(other.claim_id) AS least_other_id
FROM entry own
JOIN entry other USING (contract_source_system, contract_id, amount)
WHERE other.claim_id <> own.claim_id AND abs(other.date_of_loss - own.date_of_loss) <= 3
GROUP BY ALL
