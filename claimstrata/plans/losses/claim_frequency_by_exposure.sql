WITH latest AS (
    SELECT * FROM contract
    WHERE source_system IS NOT NULL AND contract_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY source_system, contract_id
        ORDER BY delivered_on DESC, contract_type DESC NULLS LAST,
            insured_period_from DESC NULLS LAST, insured_period_to DESC NULLS LAST)
), insured_month AS (
    SELECT source_system, contract_id, contract_type, month_start,
        greatest(first_day, month_start) AS since, least(last_day, last_day(month_start)) AS until
    FROM (
        SELECT *, unnest(range(DATE '2021-01-01', DATE '2025-01-01', INTERVAL 1 MONTH))::DATE AS month_start
        FROM latest
        WHERE first_day <= last_day
    )
    WHERE since <= until
), counted AS (
    SELECT m.*, count(DISTINCT c.claim_id) AS ids
    FROM insured_month m
    LEFT JOIN claim c ON c.contract_source_system = m.source_system AND c.contract_id = m.contract_id
        AND c.loss_day BETWEEN m.since AND m.until
    GROUP BY ALL
)
SELECT contract_type, month_start, count(*) AS contracts, sum(until - since + 1)::BIGINT AS insured_days,
    sum(ids)::BIGINT AS claims, claims * 365 / insured_days AS annual_frequency
FROM counted
GROUP BY contract_type, month_start
