SELECT c.source_system, c.claim_id, c.contract_source_system, c.contract_id, c.delivered_on,
    c.loss_day AS date_of_loss, c.amount,
    CASE WHEN c.loss_day < min(k.first_day) THEN 'before'
        WHEN c.loss_day > max(k.last_day) THEN 'after'
        ELSE 'between' END AS placement,
    min(greatest(k.first_day - c.loss_day, c.loss_day - k.last_day))::INT AS days_outside
FROM (SELECT *, row_number() OVER () AS row_no FROM claim WHERE loss_day IS NOT NULL) c
JOIN contract k ON k.source_system = c.contract_source_system AND k.contract_id = c.contract_id
WHERE k.first_day <= k.last_day
GROUP BY c.row_no, c.source_system, c.claim_id, c.contract_source_system, c.contract_id, c.delivered_on,
    c.loss_day, c.amount
HAVING NOT bool_or(c.loss_day BETWEEN k.first_day AND k.last_day)
