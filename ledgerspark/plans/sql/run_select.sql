SELECT account_id, description_norm, count(*) AS n, CAST(sum(-amount) AS DECIMAL(28,2)) AS spent
FROM ledger_transactions
WHERE amount < 0
GROUP BY account_id, description_norm
ORDER BY spent DESC, account_id, description_norm
LIMIT 100
