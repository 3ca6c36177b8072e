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
  SELECT account_id, day,
    CAST(sum(CASE WHEN amount < 0 THEN -amount ELSE 0 END) AS DECIMAL(28,2)) AS debits,
    CAST(sum(CASE WHEN amount > 0 THEN amount ELSE 0 END) AS DECIMAL(28,2)) AS credits
  FROM ledger_transactions
  WHERE day BETWEEN DATE '2023-02-15' AND DATE '2023-11-20'
  GROUP BY account_id, day)
SELECT f.account_id, f.day, f.debits, f.credits, b.balance
FROM flows f LEFT JOIN bbd b ON b.account_id = f.account_id AND b.day = f.day
