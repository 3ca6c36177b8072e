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
    sum(CASE WHEN amount < 0 THEN -amount ELSE 0 END) AS debits,
    sum(CASE WHEN amount > 0 THEN amount ELSE 0 END) AS credits
  FROM ledger_transactions
  WHERE day BETWEEN DATE '2023-02-15' AND DATE '2023-11-20'
  GROUP BY 1, 2),
monthly AS (
  SELECT f.account_id, f.month, f.debits, f.credits,
    coalesce(
      (SELECT b.balance FROM bbd b WHERE b.account_id = f.account_id AND b.day = f.month),
      (SELECT b.balance FROM bbd b
       WHERE b.account_id = f.account_id
         AND b.day >= CAST(f.month - INTERVAL 1 MONTH AS DATE) AND b.day < f.month
       ORDER BY b.day DESC LIMIT 1)) AS opening_balance
  FROM flows f)
SELECT account_id,
  CAST(sum(debits) AS DECIMAL(28,2)) AS debits,
  CAST(sum(credits) AS DECIMAL(28,2)) AS credits,
  CAST(-sum(credits) AS DECIMAL(28,2)) AS credits_negated,
  CAST(sum(credits) - sum(debits) AS DECIMAL(29,2)) AS net,
  CASE WHEN count(opening_balance) > 0
    THEN CAST(sum(opening_balance) AS DOUBLE) / count(opening_balance) END AS avg_opening_balance
FROM monthly GROUP BY account_id
