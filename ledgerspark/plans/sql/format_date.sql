SELECT account_id, fingerprint, strftime(day, '%d/%m/%Y') AS day_text FROM ledger_transactions
