SELECT contract_source_system_id, count(*) AS transactions, count(DISTINCT source_system_id) AS claims,
    coalesce(sum(amount), 0) AS total_value,
    coalesce(sum(amount) FILTER (transaction_direction = 'COINSURANCE'), 0) AS coinsurance_value,
    coalesce(sum(amount) FILTER (transaction_direction = 'REINSURANCE'), 0) AS reinsurance_value,
    min(loss_day) AS first_loss, max(loss_day) AS last_loss,
    rank() OVER (ORDER BY coalesce(sum(amount), 0) DESC) AS loss_rank
FROM silver
WHERE contract_source_system_id IS NOT NULL
GROUP BY contract_source_system_id
