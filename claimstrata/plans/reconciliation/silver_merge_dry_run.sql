WITH delivered AS (
    SELECT source_system_id, contract_source_system_id, conformed_value AS amount
    FROM conformed
    WHERE source_system_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY source_system_id, contract_source_system_id
        ORDER BY delivered_on DESC, conformed_value DESC NULLS LAST)
), compared AS (
    SELECT coalesce(d.source_system_id, s.source_system_id) AS number,
        coalesce(d.contract_source_system_id, s.contract_source_system_id) AS contract,
        count(d.source_system_id) > 0 AS is_delivered, count(s.source_system_id) > 0 AS is_stored,
        count(*) FILTER (
            abs(s.conformed_value - d.amount) < 0.000005 OR (s.conformed_value IS NULL AND d.amount IS NULL)
        ) > 0 AS agrees
    FROM delivered d
    FULL JOIN (FROM silver_transaction WHERE source_system_id IS NOT NULL) s
        ON s.source_system_id = d.source_system_id
        AND s.contract_source_system_id IS NOT DISTINCT FROM d.contract_source_system_id
    GROUP BY number, contract
)
SELECT contract AS contract_source_system_id,
    count(*) FILTER (NOT is_stored) AS new_keys,
    count(*) FILTER (NOT is_delivered) AS stored_only_keys,
    count(*) FILTER (is_stored AND is_delivered AND agrees) AS agreeing_keys,
    count(*) FILTER (is_stored AND is_delivered AND NOT agrees) AS stale_keys
FROM compared
GROUP BY contract
