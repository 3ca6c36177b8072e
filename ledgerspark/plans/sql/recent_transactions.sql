SELECT account_id, rank, day, description, amount, direction, category, category_detail, balance
FROM (
  SELECT *, CAST(row_number() OVER (
    PARTITION BY account_id
    ORDER BY day DESC, balance DESC NULLS LAST, batch_seq, source_file, page_no, line_no) AS INTEGER) AS rank
  FROM ledger_transactions)
WHERE rank <= 100
