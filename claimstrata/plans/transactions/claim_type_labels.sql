SELECT claim_id, claim_type, transaction_type FROM claim
