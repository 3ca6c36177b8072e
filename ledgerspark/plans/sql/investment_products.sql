SELECT DISTINCT account_id, coalesce(nullif(trim(category_detail), ''), 'SEM_DETALHE') AS product
FROM ledger_transactions
WHERE category IN ('aplicacao_investimento', 'resgate_investimento')
