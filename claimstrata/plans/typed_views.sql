-- The tables with their texts read strictly and the business rules applied.
WITH claim AS (
    SELECT *,
        CASE WHEN regexp_full_match(date_of_loss, '\d\d\.\d\d\.\d{4}') AND date_of_loss NOT LIKE '%.0000'
            THEN try_strptime(date_of_loss, '%d.%m.%Y')::DATE END AS loss_day,
        CASE WHEN regexp_full_match(creation_date, '\d\d\.\d\d\.\d{4} ([01]\d|2[0-3]):[0-5]\d')
            AND creation_date NOT LIKE '%.0000 %'
            THEN try_strptime(creation_date, '%d.%m.%Y %H:%M') END AS created_at,
        regexp_replace(claim_id, '^[A-Za-z_]+', '') AS claim_number,
        CASE claim_type WHEN 1 THEN 'Private' WHEN 2 THEN 'Corporate' ELSE 'Unknown' END AS transaction_type,
        CASE WHEN contains(claim_id, 'CL') THEN 'COINSURANCE'
            WHEN contains(claim_id, 'RX') THEN 'REINSURANCE' END AS transaction_direction
    FROM bronze_claim
), contract AS (
    SELECT *,
        CASE WHEN regexp_full_match(insured_period_from, '\d\d\.\d\d\.\d{4}') AND insured_period_from NOT LIKE '%.0000'
            THEN try_strptime(insured_period_from, '%d.%m.%Y')::DATE END AS first_day,
        CASE WHEN regexp_full_match(insured_period_to, '\d\d\.\d\d\.\d{4}') AND insured_period_to NOT LIKE '%.0000'
            THEN try_strptime(insured_period_to, '%d.%m.%Y')::DATE END AS last_day
    FROM bronze_contract
), silver AS (
    SELECT *,
        TRY_CAST(conformed_value::VARCHAR AS DECIMAL(16, 5)) AS amount,
        CASE WHEN regexp_full_match(business_date, '\d{4}-\d\d-\d\d') AND business_date NOT LIKE '0000%'
            THEN TRY_CAST(business_date AS DATE) END AS loss_day,
        CASE WHEN regexp_full_match(creation_date, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            AND creation_date NOT LIKE '0000%'
            THEN TRY_CAST(creation_date AS TIMESTAMP) END AS created_at
    FROM silver_transaction
), current_claim AS (
    FROM silver
    WHERE contract_source_system_id IS NOT NULL AND loss_day IS NOT NULL AND amount IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY contract_source_system_id, source_system_id, transaction_direction,
            CASE WHEN coalesce(source_system_id, '') = '' THEN (loss_day, creation_date, amount) END
        ORDER BY system_timestamp DESC, amount DESC, loss_day) = 1
), conformed AS (
    SELECT 'Europe 3' AS contract_source_system, k.contract_id AS contract_source_system_id,
        c.claim_number AS source_system_id, c.transaction_type, c.transaction_direction,
        c.amount::VARCHAR::DOUBLE AS conformed_value, c.loss_day::VARCHAR AS business_date,
        c.created_at::VARCHAR AS creation_date, TIMESTAMPTZ '2025-02-03 06:00:00+00' AS system_timestamp,
        d.digest AS nse_id, c.delivered_on
    FROM claim c
    LEFT JOIN bronze_contract k ON k.source_system = c.contract_source_system AND k.contract_id = c.contract_id
    LEFT JOIN bronze_nse_id d ON d.claim_id = c.claim_id
), response_member AS (
    SELECT request_id, member.key AS name, CASE WHEN member.type = 'VARCHAR' THEN member.value ->> '$' END AS text
    FROM digest_responses, json_each(CASE WHEN json_valid(response_body) THEN response_body END) member
    QUALIFY row_number() OVER (PARTITION BY request_id, member.key ORDER BY member.id DESC) = 1
), response AS (
    SELECT *,
        CASE WHEN http_status IS NULL THEN 'no_answer'
            WHEN http_status <> 200 THEN 'http_error'
            WHEN body_type IS DISTINCT FROM 'OBJECT' THEN 'bad_body'
            WHEN digest IS NULL THEN 'no_digest'
            WHEN answered_at IS NULL THEN 'bad_time' END AS fault
    FROM (
        SELECT request_id, claim_id, attempt, http_status,
            json_type(CASE WHEN json_valid(response_body) THEN response_body END) AS body_type,
            CASE WHEN stored_timestamp NOT LIKE '0000%' AND regexp_full_match(stored_timestamp,
                    '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?')
                THEN TRY_CAST(regexp_replace(stored_timestamp, '(T[\d:.]+)$', '\1Z') AS TIMESTAMPTZ) END AS answered_at
        FROM digest_responses
    )
    LEFT JOIN (
        SELECT request_id,
            max(text) FILTER (name = 'Digest') AS digest, max(text) FILTER (name = 'DigestEnc') AS digest_enc,
            max(text) FILTER (name = 'Type') AS digest_type, max(text) FILTER (name = 'Key') AS digest_key
        FROM response_member
        GROUP BY request_id
    ) USING (request_id)
), data_line AS (
    -- `fields` is null for a malformed line.
    SELECT feed, file_name, line_no, line_text,
        CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') AND len(pieces) = width
            THEN [nullif(if(piece LIKE '"%', replace(piece[2:-2], '""', '"'), piece), '') FOR piece IN pieces]
        END AS fields
    FROM (
        SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS pieces
        FROM (
            SELECT 'claim' AS feed, 8 AS width, * FROM claim_lines
            UNION ALL
            SELECT 'contract', 6, * FROM contract_lines
        )
        WHERE line_no > 1
    )
), claim_line AS (
    SELECT file_name, line_no, line_text, fields,
        fields[1] AS source_system, fields[2] AS claim_id, fields[3] AS contract_source_system,
        TRY_CAST(regexp_extract(fields[4], '^[+-]?\d+$') AS BIGINT) AS contract_id,
        TRY_CAST(regexp_extract(fields[5], '^[+-]?\d+$') AS BIGINT) AS claim_type,
        CASE WHEN regexp_full_match(fields[6], '\d\d\.\d\d\.\d{4}') AND fields[6] NOT LIKE '%.0000'
            THEN try_strptime(fields[6], '%d.%m.%Y')::DATE END AS date_of_loss,
        TRY_CAST(regexp_extract(fields[7], '^[+-]?\d+(\.\d+)?$') AS DECIMAL(16, 5)) AS amount,
        CASE WHEN regexp_full_match(fields[8], '\d\d\.\d\d\.\d{4} ([01]\d|2[0-3]):[0-5]\d')
            AND fields[8] NOT LIKE '%.0000 %'
            THEN try_strptime(fields[8], '%d.%m.%Y %H:%M') END AS creation_date
    FROM data_line
    WHERE feed = 'claim'
), split_line AS (
    SELECT folder, file_name, line_no, line_text,
        if(line_no = 1 AND line_text[1] = chr(65279), line_text[2:], line_text) || ',' AS ended,
        CASE WHEN regexp_full_match(ended, '(("([^"]|"")*"|[^",]*),)+') THEN [
            nullif(if(piece LIKE '"%', replace(piece[2:-2], '""', '"'), piece), '')
            FOR piece IN regexp_extract_all(ended, '("(?:[^"]|"")*"|[^",]*),', 1)] END AS pieces
    FROM (SELECT 'waiting' AS folder, * FROM claim_lines UNION ALL SELECT 'daily', * FROM daily_claim_lines)
), headed_line AS (
    -- The claim lines read by their file's header. `fields` is in the declared order, and null for a malformed line.
    SELECT folder, file_name, line.line_text, list_count(positions) IS NOT DISTINCT FROM 8 AS is_complete,
        CASE WHEN len(line.pieces) = len(names) THEN [line.pieces[place] FOR place IN positions] END AS fields,
        fields[1] AS source_system, fields[2] AS claim_id, fields[3] AS contract_source_system,
        TRY_CAST(regexp_extract(fields[4], '^[+-]?\d+$') AS BIGINT) AS contract_id,
        TRY_CAST(regexp_extract(fields[5], '^[+-]?\d+$') AS BIGINT) AS claim_type,
        CASE WHEN regexp_full_match(fields[6], '\d\d\.\d\d\.\d{4}') AND fields[6] NOT LIKE '%.0000'
            THEN try_strptime(fields[6], '%d.%m.%Y')::DATE END AS date_of_loss,
        TRY_CAST(regexp_extract(fields[7], '^[+-]?\d+(\.\d+)?$') AS DECIMAL(16, 5)) AS amount,
        CASE WHEN regexp_full_match(fields[8], '\d\d\.\d\d\.\d{4} ([01]\d|2[0-3]):[0-5]\d')
            AND fields[8] NOT LIKE '%.0000 %'
            THEN try_strptime(fields[8], '%d.%m.%Y %H:%M') END AS creation_date
    FROM split_line line
    LEFT JOIN (
        SELECT folder, file_name, [lower(piece) FOR piece IN pieces] AS names,
            [if(len([other FOR other IN names IF other = name]) = 1, list_position(names, name), NULL) FOR name IN [
                'source_system', 'claim_id', 'contract_source_system', 'contract_id',
                'claim_type', 'date_of_loss', 'amount', 'creation_date']] AS positions
        FROM split_line
        WHERE line_no = 1
    ) USING (folder, file_name)
    WHERE line_no > 1
)
