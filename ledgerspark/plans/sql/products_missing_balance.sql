WITH bal AS (
  SELECT account_id, product, day, balance
  FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, product, day ORDER BY change_seq DESC) AS rn
    FROM investment_changes)
  WHERE rn = 1 AND op <> 'delete'),
products AS (
  SELECT DISTINCT account_id, coalesce(nullif(trim(category_detail), ''), 'SEM_DETALHE') AS product
  FROM ledger_transactions
  WHERE category IN ('aplicacao_investimento', 'resgate_investimento'))
SELECT p.account_id, p.product FROM products p
WHERE NOT EXISTS (
  SELECT 1 FROM bal b
  WHERE b.account_id = p.account_id AND b.product = p.product AND b.day = DATE '2024-12-31')
