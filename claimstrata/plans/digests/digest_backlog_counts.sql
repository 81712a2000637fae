SELECT delivered_on, count(*) AS claim_rows, count(*) - count(c.claim_id) AS null_id_rows,
    count(DISTINCT c.claim_id) AS distinct_ids, count(DISTINCT d.claim_id) AS processed_ids,
    distinct_ids - processed_ids AS pending_ids
FROM bronze_claim c
LEFT JOIN bronze_nse_id d ON d.claim_id = c.claim_id
GROUP BY ROLLUP (delivered_on)
