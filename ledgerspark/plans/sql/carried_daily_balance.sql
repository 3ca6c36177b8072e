WITH obs AS (
  SELECT account_id, day, balance
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY account_id, day
      ORDER BY batch_seq DESC, source_file DESC, page_no DESC, line_no DESC) AS rn
    FROM ledger_daily_balances)
  WHERE rn = 1
  UNION ALL
  SELECT account_id, day, balance FROM ledger_transactions WHERE balance IS NOT NULL),
bbd AS (SELECT account_id, day, max(balance) AS balance FROM obs GROUP BY account_id, day),
span AS (SELECT account_id, min(day) AS lo, max(day) AS hi FROM bbd GROUP BY 1),
days AS (
  SELECT s.account_id, CAST(d AS DATE) AS day
  FROM span s, LATERAL (SELECT unnest(generate_series(CAST(s.lo AS TIMESTAMP), CAST(s.hi AS TIMESTAMP), INTERVAL 1 DAY)) AS d))
SELECT d.account_id, d.day, b.balance, b.day AS balance_day, b.day = d.day AS reported
FROM days d ASOF JOIN bbd b ON b.account_id = d.account_id AND d.day >= b.day
