SELECT contract_source_system_id, cover_year::INT AS cover_year, premium, coalesce(claims, 0) AS claims,
    coalesce(loss, 0) AS gross_loss, CASE WHEN premium > 0 THEN gross_loss::DOUBLE / premium::DOUBLE END AS loss_ratio
FROM (
    SELECT contract_source_system_id, year(loss_day) AS cover_year, count(*) AS claims, sum(amount) AS loss
    FROM current_claim
    GROUP BY ALL
)
FULL JOIN (
    SELECT contract_id AS contract_source_system_id, cover_year, premium
    FROM contract_terms
    WHERE contract_id IS NOT NULL AND cover_year IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contract_id, cover_year ORDER BY agreed_on DESC, terms_id DESC) = 1
) USING (contract_source_system_id, cover_year)
