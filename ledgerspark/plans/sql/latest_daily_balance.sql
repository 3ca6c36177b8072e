SELECT account_id, day, balance, batch_seq, source_file, page_no, line_no
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY account_id, day
    ORDER BY batch_seq DESC, source_file DESC, page_no DESC, line_no DESC) AS rn
  FROM ledger_daily_balances)
WHERE rn = 1
