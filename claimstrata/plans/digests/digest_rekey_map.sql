SELECT claim_id, digest AS stored_digest,
    md5(claim_id) AS md5_digest, sha1(claim_id) AS sha1_digest, sha256(claim_id) AS sha256_digest
FROM (SELECT claim_id FROM bronze_claim UNION SELECT claim_id FROM bronze_nse_id)
LEFT JOIN bronze_nse_id USING (claim_id)
WHERE claim_id IS NOT NULL
