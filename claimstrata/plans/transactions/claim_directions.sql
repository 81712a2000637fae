SELECT claim_id, transaction_direction FROM claim
