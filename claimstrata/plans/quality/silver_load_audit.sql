SELECT system_timestamp, count(*) AS transactions,
    count(DISTINCT (source_system_id, contract_source_system_id))
        FILTER (source_system_id IS NOT NULL AND NOT stored_before) AS new_keys,
    count(source_system_id) FILTER (NOT stored_before) - new_keys AS repeated_rows,
    count(*) FILTER (stored_before) AS reloaded_rows,
    count(*) - count(source_system_id) AS no_key_rows,
    count(*) - count(contract_source_system_id) AS no_contract_rows,
    count(*) - count(nse_id) AS no_digest_rows
FROM (
    SELECT *, EXISTS (
        SELECT 1 FROM silver_transaction earlier
        WHERE earlier.source_system_id = s.source_system_id AND earlier.system_timestamp < s.system_timestamp
            AND earlier.contract_source_system_id IS NOT DISTINCT FROM s.contract_source_system_id
    ) AS stored_before
    FROM silver_transaction s
)
GROUP BY system_timestamp
