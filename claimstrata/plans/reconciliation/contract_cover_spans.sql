WITH period AS (
    SELECT DISTINCT source_system, contract_id, first_day, last_day
    FROM contract
    WHERE source_system IS NOT NULL AND contract_id IS NOT NULL AND first_day <= last_day
), opening AS (
    SELECT * FROM period p
    WHERE NOT EXISTS (
        SELECT 1 FROM period o
        WHERE o.source_system = p.source_system AND o.contract_id = p.contract_id
            AND p.first_day - 1 BETWEEN o.first_day AND o.last_day)
), closing AS (
    SELECT * FROM period p
    WHERE NOT EXISTS (
        SELECT 1 FROM period o
        WHERE o.source_system = p.source_system AND o.contract_id = p.contract_id
            AND p.last_day + 1 BETWEEN o.first_day AND o.last_day)
)
SELECT source_system AS contract_source_system, contract_id, row_number() OVER in_order AS span_no,
    first_day, last_day, first_day - lag(last_day) OVER in_order - 1 AS gap_days
FROM (
    SELECT source_system, contract_id, opening.first_day, min(closing.last_day) AS last_day
    FROM opening
    JOIN closing USING (source_system, contract_id)
    WHERE closing.last_day >= opening.first_day
    GROUP BY ALL
)
WINDOW in_order AS (PARTITION BY source_system, contract_id ORDER BY first_day)
