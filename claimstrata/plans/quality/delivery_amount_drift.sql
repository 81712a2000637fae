WITH banded AS (
    SELECT source_system, delivered_on,
        len([bound FOR bound IN [0, 100, 300, 1000, 3000, 10000, 30000, 100000, 1000000] IF amount > bound]) AS band
    FROM bronze_claim
    WHERE amount IS NOT NULL
), cell AS (
    SELECT d.source_system, d.delivered_on,
        count(*) FILTER (c.delivered_on = d.delivered_on) AS claim_rows,
        count(*) FILTER (c.delivered_on < d.delivered_on) AS earlier_rows,
        (count(*) FILTER (c.delivered_on = d.delivered_on AND c.band = d.band) + 0.5) / (claim_rows + 5) AS now,
        (count(*) FILTER (c.delivered_on < d.delivered_on AND c.band = d.band) + 0.5) / (earlier_rows + 5) AS usual
    FROM (SELECT DISTINCT source_system, delivered_on, unnest(range(10)) AS band FROM banded) d
    JOIN banded c ON c.source_system IS NOT DISTINCT FROM d.source_system
    GROUP BY d.source_system, d.delivered_on, d.band
)
SELECT source_system, delivered_on, claim_rows, earlier_rows,
    sum((now - usual) * ln(now / usual)) FILTER (earlier_rows > 0) AS stability_index,
    stability_index > 0.25 AS shifted
FROM cell
GROUP BY source_system, delivered_on, claim_rows, earlier_rows
