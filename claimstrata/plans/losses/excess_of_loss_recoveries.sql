WITH large AS (
    SELECT contract_source_system_id, loss_day AS lost_on, year(lost_on) AS loss_year,
        least(amount - 10000, 40000) AS to_layer
    FROM current_claim
    WHERE amount > 10000
)
SELECT contract_source_system_id, loss_year, count(*) AS claims, sum(to_layer) AS layer_loss,
    least(layer_loss, 120000) AS recovered, min(lost_on) FILTER (so_far >= 120000) AS exhausted_on
FROM (
    SELECT *, sum(to_layer) OVER (PARTITION BY contract_source_system_id, loss_year ORDER BY lost_on) AS so_far
    FROM large
)
GROUP BY contract_source_system_id, loss_year
