SELECT account_id, batch_seq, source_file, page_no, line_no, day, description, description_norm,
  amount, balance, direction, category, category_detail, fingerprint, month
FROM ledger_transactions
