SELECT source_system, transaction_type, count(*) AS claim_rows, avg(days) AS mean_lag, max(days)::INT AS max_lag,
    quantile_cont(days, 0.5) AS p50_lag, quantile_cont(days, 0.9) AS p90_lag, quantile_cont(days, 0.99) AS p99_lag
FROM (SELECT *, created_at::DATE - loss_day AS days FROM claim)
WHERE days >= 0
GROUP BY source_system, transaction_type
