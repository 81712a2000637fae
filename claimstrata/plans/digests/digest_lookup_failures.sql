SELECT claim_id, count(*) OVER lookup AS calls,
    request_id AS last_request_id, fault AS last_fault, http_status AS last_http_status
FROM response
ANTI JOIN bronze_nse_id USING (claim_id)
WHERE claim_id IS NOT NULL
WINDOW lookup AS (PARTITION BY claim_id)
QUALIFY request_id = max(request_id) OVER lookup AND bool_and(fault IS NOT NULL) OVER lookup
