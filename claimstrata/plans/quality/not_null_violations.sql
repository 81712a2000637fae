WITH required AS (
    SELECT 'bronze_claim' AS table_name, *
    FROM (SELECT count(*) AS total_rows, count(COLUMNS(* EXCLUDE (claim_type, delivered_on))) FROM bronze_claim)
    UNPIVOT (filled FOR column_name IN (* EXCLUDE (total_rows)))
    UNION ALL
    SELECT 'bronze_contract', *
    FROM (SELECT count(*) AS total_rows, count(COLUMNS(* EXCLUDE (contract_type, delivered_on))) FROM bronze_contract)
    UNPIVOT (filled FOR column_name IN (* EXCLUDE (total_rows)))
    UNION ALL
    SELECT 'bronze_nse_id', *
    FROM (SELECT count(*) AS total_rows, count(COLUMNS('^(claim_id|digest|stored_timestamp|processed_date)$'))
        FROM bronze_nse_id)
    UNPIVOT (filled FOR column_name IN (* EXCLUDE (total_rows)))
    UNION ALL
    SELECT 'silver_transaction', *
    FROM (SELECT count(*) AS total_rows, count(COLUMNS(*)) FROM silver_transaction)
    UNPIVOT (filled FOR column_name IN (* EXCLUDE (total_rows)))
)
SELECT table_name, column_name, total_rows, total_rows - filled AS null_rows, total_rows = filled AS passed
FROM required
