SELECT claim_id, min(delivered_on) AS first_delivered_on, count(*) AS claim_rows
FROM bronze_claim
ANTI JOIN bronze_nse_id USING (claim_id)
WHERE claim_id IS NOT NULL
GROUP BY claim_id
