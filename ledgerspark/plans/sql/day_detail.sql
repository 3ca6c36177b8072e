SELECT account_id,
  CAST(row_number() OVER (PARTITION BY account_id ORDER BY batch_seq, source_file, page_no, line_no) AS INTEGER) AS seq,
  day, description, amount, direction, category, category_detail
FROM ledger_transactions
WHERE day = DATE '2023-06-01'
