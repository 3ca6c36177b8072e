SELECT account_id, day,
  CAST(sum(CASE WHEN amount < 0 THEN -amount ELSE 0 END) AS DECIMAL(28,2)) AS debits,
  CAST(sum(CASE WHEN amount > 0 THEN amount ELSE 0 END) AS DECIMAL(28,2)) AS credits
FROM ledger_transactions
WHERE day BETWEEN DATE '2023-02-15' AND DATE '2023-11-20'
GROUP BY account_id, day
