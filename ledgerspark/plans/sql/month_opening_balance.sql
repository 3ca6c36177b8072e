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
months AS (
  SELECT DISTINCT account_id, month FROM (
    SELECT account_id, CAST(date_trunc('month', day) + INTERVAL 1 MONTH AS DATE) AS month FROM bbd
    UNION ALL
    SELECT account_id, day AS month FROM bbd WHERE dayofmonth(day) = 1))
SELECT m.account_id, m.month,
  coalesce(
    (SELECT b.balance FROM bbd b WHERE b.account_id = m.account_id AND b.day = m.month),
    (SELECT b.balance FROM bbd b
     WHERE b.account_id = m.account_id
       AND b.day >= CAST(m.month - INTERVAL 1 MONTH AS DATE) AND b.day < m.month
     ORDER BY b.day DESC LIMIT 1)) AS opening_balance
FROM months m
