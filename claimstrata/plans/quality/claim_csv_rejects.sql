SELECT file_name, line_no, line_text, if(fields IS NULL, 'malformed', 'bad_fields') AS reason,
    CASE WHEN fields IS NOT NULL THEN concat_ws(',',
        if(fields[1] IS NULL, 'source_system', NULL),
        if(fields[2] IS NULL, 'claim_id', NULL),
        if(fields[3] IS NULL, 'contract_source_system', NULL),
        if(fields[4] IS NULL, 'contract_id', NULL),
        if(fields[6] IS NULL, 'date_of_loss', NULL),
        if(fields[7] IS NULL, 'amount', NULL),
        if(fields[8] IS NULL, 'creation_date', NULL)) END AS missing_columns,
    CASE WHEN fields IS NOT NULL THEN concat_ws(',',
        if(fields[4] IS NOT NULL AND contract_id IS NULL, 'contract_id', NULL),
        if(fields[5] IS NOT NULL AND claim_type IS NULL, 'claim_type', NULL),
        if(fields[6] IS NOT NULL AND date_of_loss IS NULL, 'date_of_loss', NULL),
        if(fields[7] IS NOT NULL AND amount IS NULL, 'amount', NULL),
        if(fields[8] IS NOT NULL AND creation_date IS NULL, 'creation_date', NULL)) END AS unreadable_columns
FROM claim_line
WHERE fields IS NULL OR missing_columns <> '' OR unreadable_columns <> ''
