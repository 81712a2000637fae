SELECT DISTINCT claim_id FROM bronze_claim WHERE claim_id <> ''
