SELECT claim_id, 'malformed_digest' AS finding, digest FROM bronze_nse_id
WHERE NOT regexp_full_match(digest, '[0-9a-f]{32}')
UNION ALL
SELECT claim_id, 'shared_digest', digest FROM bronze_nse_id
WHERE digest <> '' QUALIFY count(*) OVER (PARTITION BY digest) > 1
UNION ALL
SELECT claim_id, 'unexpected_labels', digest FROM bronze_nse_id
WHERE digest_enc IS DISTINCT FROM 'hex' OR digest_type IS DISTINCT FROM 'MD4'
UNION ALL
SELECT claim_id, 'processed_before_stored', digest FROM bronze_nse_id
WHERE processed_date < stored_timestamp
UNION ALL
SELECT claim_id, 'no_claim', digest FROM bronze_nse_id
ANTI JOIN bronze_claim USING (claim_id)
