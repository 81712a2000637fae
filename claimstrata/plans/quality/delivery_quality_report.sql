SELECT delivered_on, source_system, count(*) AS claim_rows,
    count(*) FILTER (
        source_system IS NULL OR claim_id IS NULL OR contract_source_system IS NULL OR contract_id IS NULL
    ) AS null_key_rows,
    count(*) - count(DISTINCT (
        claim_id, contract_source_system, contract_id, claim_type, date_of_loss, amount, creation_date
    )) AS copy_rows,
    count(*) FILTER (claim_type IS NULL OR claim_type NOT IN (1, 2)) AS unknown_type_rows,
    count(*) FILTER (amount IS NULL OR amount = 0) AS bad_amount_rows,
    count(*) - count(loss_day) AS bad_loss_date_rows,
    count(*) - count(created_at) AS bad_creation_rows,
    count(*) FILTER (loss_day > created_at::DATE) AS loss_after_creation_rows,
    count(*) FILTER (delivered_on - created_at::DATE > 100) AS late_rows
FROM claim
GROUP BY delivered_on, source_system
