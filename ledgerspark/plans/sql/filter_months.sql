SELECT account_id, fingerprint, day, amount
FROM ledger_transactions
WHERE day BETWEEN DATE '2023-03-01' AND DATE '2023-08-31'
