SELECT request_id, claim_id, attempt, http_status, digest, digest_enc, digest_type, digest_key,
    answered_at AS stored_timestamp, fault
FROM response
