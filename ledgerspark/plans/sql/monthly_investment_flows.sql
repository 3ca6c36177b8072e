SELECT account_id, coalesce(nullif(trim(category_detail), ''), 'SEM_DETALHE') AS product,
  CAST(date_trunc('month', day) AS DATE) AS month,
  CAST(sum(CASE WHEN category = 'aplicacao_investimento' THEN -amount ELSE 0 END) AS DECIMAL(28,2)) AS invested,
  CAST(sum(CASE WHEN category = 'resgate_investimento' THEN -amount ELSE 0 END) AS DECIMAL(28,2)) AS redeemed
FROM ledger_transactions
WHERE category IN ('aplicacao_investimento', 'resgate_investimento')
GROUP BY 1, 2, 3
