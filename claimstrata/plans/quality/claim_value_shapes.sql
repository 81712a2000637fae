SELECT source_system, column_name,
    (text).regexp_replace('[0-9]', '9', 'g').regexp_replace('9{5,}', '9+', 'g')
        .regexp_replace('[A-Z]', 'A', 'g').regexp_replace('A{5,}', 'A+', 'g')
        .regexp_replace('[a-z]', 'a', 'g').regexp_replace('a{5,}', 'a+', 'g') AS shape,
    count(*) AS claim_rows, min(delivered_on) AS first_delivered_on, max(delivered_on) AS last_delivered_on
FROM bronze_claim
UNPIVOT INCLUDE NULLS (text FOR column_name IN (claim_id, date_of_loss, creation_date))
GROUP BY ALL
