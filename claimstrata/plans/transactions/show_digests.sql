SELECT *, count(*) OVER () AS total_rows
FROM bronze_nse_id
ORDER BY claim_id
LIMIT 20
