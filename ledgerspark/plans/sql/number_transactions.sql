SELECT account_id, fingerprint,
  row_number() OVER (PARTITION BY account_id ORDER BY batch_seq, source_file, page_no, line_no) AS txn_no
FROM ledger_transactions
