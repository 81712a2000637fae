SELECT source_system, delivered_on,
    (row_number() OVER (stratum ORDER BY sha256('audit-1:' || claim_id), claim_id))::INT AS draw_no,
    claim_id, count(*) OVER stratum AS population, population / least(population, 25) AS weight
FROM (SELECT DISTINCT source_system, delivered_on, claim_id FROM bronze_claim WHERE claim_id IS NOT NULL)
WINDOW stratum AS (PARTITION BY source_system, delivered_on)
QUALIFY draw_no <= 25
