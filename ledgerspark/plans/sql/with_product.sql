SELECT account_id, fingerprint, category,
  coalesce(nullif(trim(category_detail), ''), 'SEM_DETALHE') AS product
FROM ledger_transactions
