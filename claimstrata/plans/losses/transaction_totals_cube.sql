SELECT grouping(transaction_type, transaction_direction, business_year)::INT AS rolled_up,
    transaction_type, transaction_direction, business_year,
    count(*) AS transactions, count(DISTINCT contract_source_system_id) AS contracts,
    sum(amount) AS total_value, max(amount) AS largest_value
FROM (SELECT *, year(loss_day)::INT AS business_year FROM silver)
GROUP BY CUBE (transaction_type, transaction_direction, business_year)
HAVING count(*) > 0
