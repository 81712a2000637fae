SELECT claim_id, claim_number AS source_system_id FROM claim
