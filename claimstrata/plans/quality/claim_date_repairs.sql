WITH unreadable AS (
    SELECT 'date_of_loss' AS column_name, date_of_loss AS text, '()' AS time_form FROM claim WHERE loss_day IS NULL
    UNION ALL
    SELECT 'creation_date', creation_date, '[T ]((?:[01]\d|2[0-3]):[0-5]\d)(?::[0-5]\d)?'
    FROM claim
    WHERE created_at IS NULL
), taken_apart AS (
    SELECT column_name, text,
        regexp_extract(text, '^ *(\d{4}-\d\d-\d\d|\d\d?\.\d\d?\.\d{4})' || time_form || ' *$', 1) AS day_part,
        regexp_extract(text, '^ *(\d{4}-\d\d-\d\d|\d\d?\.\d\d?\.\d{4})' || time_form || ' *$', 2) AS time_part
    FROM unreadable
    WHERE text IS NOT NULL
)
SELECT column_name, text, count(*) AS claim_rows,
    CASE WHEN NOT contains(day_part, '0000')
        THEN rtrim(strftime(try_strptime(day_part, ['%Y-%m-%d', '%d.%m.%Y']), '%d.%m.%Y') || ' ' || time_part)
    END AS repaired
FROM taken_apart
GROUP BY ALL
