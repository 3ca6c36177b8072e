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
flows AS (
  SELECT account_id, CAST(date_trunc('month', day) AS DATE) AS month,
    CAST(sum(CASE WHEN amount < 0 THEN -amount ELSE 0 END) AS DECIMAL(28,2)) AS debits,
    CAST(sum(CASE WHEN amount > 0 THEN amount ELSE 0 END) AS DECIMAL(28,2)) AS credits,
    count(*) AS entries, count(DISTINCT day) AS active_days
  FROM ledger_transactions GROUP BY 1, 2)
SELECT f.account_id, f.month, f.debits, f.credits,
  CAST(f.credits - f.debits AS DECIMAL(29,2)) AS net,
  coalesce(
    (SELECT b.balance FROM bbd b WHERE b.account_id = f.account_id AND b.day = f.month),
    (SELECT b.balance FROM bbd b
     WHERE b.account_id = f.account_id
       AND b.day >= CAST(f.month - INTERVAL 1 MONTH AS DATE) AND b.day < f.month
     ORDER BY b.day DESC LIMIT 1)) AS opening_balance,
  f.entries,
  (SELECT count(*) FROM bbd b WHERE b.account_id = f.account_id
     AND CAST(date_trunc('month', b.day) AS DATE) = f.month) AS snapshot_days,
  f.active_days
FROM flows f
