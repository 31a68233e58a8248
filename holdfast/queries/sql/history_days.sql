SELECT unnest(range(DATE '2024-01-01', DATE '2026-07-01', INTERVAL 1 DAY))::DATE AS day
