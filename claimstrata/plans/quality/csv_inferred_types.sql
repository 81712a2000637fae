WITH field AS (
    SELECT feed, file_name, generate_subscripts(fields, 1)::INT AS field_no, unnest(fields) AS text FROM data_line
), profile AS (
    SELECT feed, file_name, field_no, count(*) - count(text) AS empty_values,
        max(CASE WHEN text IS NULL THEN NULL
            WHEN NOT regexp_full_match(text, '[+-]?\d+(\.\d+)?') THEN 4
            WHEN contains(text, '.') OR TRY_CAST(text AS BIGINT) IS NULL THEN 3
            WHEN TRY_CAST(text AS INT) IS NULL THEN 2
            ELSE 1 END) AS width
    FROM field
    GROUP BY feed, file_name, field_no
)
SELECT feed, file_name, field_no, empty_values,
    ['int', 'bigint', 'double', 'string'][coalesce(width, 4)] AS inferred_type,
    ['int', 'bigint', 'double', 'string'][coalesce(max(width) OVER (PARTITION BY feed, field_no), 4)] AS feed_type
FROM profile
