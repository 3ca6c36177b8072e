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
series AS (
  SELECT account_id, day, lag(day) OVER (PARTITION BY account_id ORDER BY day) AS previous_day,
    lag(balance) OVER (PARTITION BY account_id ORDER BY day) AS previous_balance, balance AS reported_balance
  FROM bbd),
r AS (
  SELECT s.*,
    CAST(coalesce((SELECT sum(t.amount) FROM ledger_transactions t
                   WHERE t.account_id = s.account_id AND t.day > s.previous_day AND t.day <= s.day), 0)
         AS DECIMAL(28,2)) AS movements
  FROM series s WHERE previous_day IS NOT NULL)
SELECT account_id, day, previous_day, previous_balance, movements,
  CAST(previous_balance + movements AS DECIMAL(29,2)) AS expected_balance,
  reported_balance,
  CAST(reported_balance - (previous_balance + movements) AS DECIMAL(30,2)) AS difference
FROM r
