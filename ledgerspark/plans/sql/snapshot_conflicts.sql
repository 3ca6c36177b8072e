WITH latest AS (
  SELECT account_id, day, balance
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY account_id, day
      ORDER BY batch_seq DESC, source_file DESC, page_no DESC, line_no DESC) AS rn
    FROM ledger_daily_balances)
  WHERE rn = 1),
readings AS (SELECT account_id, day, count(*) AS readings FROM ledger_daily_balances GROUP BY 1, 2),
ledger AS (
  SELECT account_id, day, max(balance) AS ledger_balance,
    bool_or(balance <> (SELECT t.balance FROM latest t
                        WHERE t.account_id = lt.account_id AND t.day = lt.day)) AS differs
  FROM ledger_transactions lt WHERE balance IS NOT NULL GROUP BY 1, 2)
SELECT l.account_id, l.day, l.ledger_balance, t.balance AS latest_balance,
  greatest(l.ledger_balance, t.balance) AS shown_balance, r.readings
FROM ledger l
JOIN latest t ON t.account_id = l.account_id AND t.day = l.day
JOIN readings r ON r.account_id = l.account_id AND r.day = l.day
WHERE l.differs
