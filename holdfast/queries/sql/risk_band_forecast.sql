WITH RECURSIVE migration AS {risk_band_migration},
bands AS (SELECT unnest(['HIGH RISK', 'MEDIUM RISK', 'LOW RISK']) AS band),
moves AS (
    SELECT source.band AS from_band, target.band AS to_band,
           (SELECT ifnull(sum(customers), 0) FROM migration
            WHERE from_level = source.band AND to_level = target.band) AS pairs
    FROM bands source, bands target
),
chances AS (
    SELECT from_band, to_band,
           ifnull(pairs / nullif(sum(pairs) OVER (PARTITION BY from_band), 0),
                  if(from_band = to_band, 1, 0)) AS chance
    FROM moves
),
forecast (months_ahead, risk_level, expected_customers) AS (
    SELECT 0, band,
           (SELECT ifnull(sum(customers), 0)::DOUBLE FROM migration
            WHERE to_level = band AND snapshot_date = DATE '2026-06-30')
    FROM bands
    UNION ALL
    SELECT months_ahead + 1, to_band, sum(expected_customers * chance)
    FROM forecast JOIN chances ON from_band = risk_level
    WHERE months_ahead < 12
    GROUP BY ALL
)
SELECT * FROM forecast
