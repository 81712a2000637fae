SELECT c.* EXCLUDE (row_no), k.contract_type, k.insured_period_from, k.insured_period_to,
    k.delivered_on AS contract_delivered_on
FROM (SELECT *, row_number() OVER () AS row_no FROM bronze_claim) c
LEFT JOIN bronze_contract k
    ON k.source_system = c.contract_source_system AND k.contract_id = c.contract_id AND k.delivered_on <= c.delivered_on
QUALIFY 1 = row_number() OVER (
    PARTITION BY c.row_no
    ORDER BY k.delivered_on DESC, k.contract_type DESC NULLS LAST,
        k.insured_period_from DESC NULLS LAST, k.insured_period_to DESC NULLS LAST)
