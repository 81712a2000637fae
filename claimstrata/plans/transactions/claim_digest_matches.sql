SELECT claim_id, delivered_on, digest AS nse_id
FROM bronze_claim
LEFT JOIN bronze_nse_id USING (claim_id)
