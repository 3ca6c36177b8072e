WITH months AS (SELECT DISTINCT account_id, CAST(date_trunc('month', day) AS DATE) AS month FROM ledger_transactions),
span AS (SELECT account_id, min(month) AS lo, max(month) AS hi FROM months GROUP BY 1),
calendar AS (
  SELECT s.account_id, CAST(m AS DATE) AS month
  FROM span s, LATERAL (SELECT unnest(generate_series(CAST(s.lo AS TIMESTAMP), CAST(s.hi AS TIMESTAMP), INTERVAL 1 MONTH)) AS m))
SELECT c.account_id, c.month FROM calendar c
WHERE NOT EXISTS (SELECT 1 FROM months m WHERE m.account_id = c.account_id AND m.month = c.month)
