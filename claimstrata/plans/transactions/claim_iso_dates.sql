SELECT claim_id, date_of_loss, loss_day::VARCHAR AS business_date,
    claim.creation_date AS source_creation_date, created_at::VARCHAR AS creation_date
FROM claim
