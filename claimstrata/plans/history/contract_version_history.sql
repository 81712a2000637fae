WITH state AS (
    SELECT *, [contract_type, insured_period_from, insured_period_to] AS terms
    FROM bronze_contract
    WHERE source_system IS NOT NULL AND contract_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY source_system, contract_id, delivered_on
        ORDER BY contract_type DESC NULLS LAST, insured_period_from DESC NULLS LAST, insured_period_to DESC NULLS LAST)
), change AS (
    SELECT * FROM state
    QUALIFY terms IS DISTINCT FROM lag(terms) OVER (PARTITION BY source_system, contract_id ORDER BY delivered_on)
)
SELECT source_system, contract_id, (row_number() OVER versions)::INT AS version_no,
    contract_type, insured_period_from, insured_period_to,
    delivered_on AS valid_from, lead(delivered_on) OVER versions AS valid_to
FROM change
WINDOW versions AS (PARTITION BY source_system, contract_id ORDER BY delivered_on)
