WITH bal AS (
  SELECT account_id, product, day, balance
  FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, product, day ORDER BY change_seq DESC) AS rn
    FROM investment_changes)
  WHERE rn = 1 AND op <> 'delete'),
latest AS (
  SELECT b.account_id, b.product, b.day AS balance_day, b.balance
  FROM bal b
  JOIN (SELECT account_id, product, max(day) AS d FROM bal WHERE day <= DATE '2024-12-31' GROUP BY 1, 2) m
    ON m.account_id = b.account_id AND m.product = b.product AND m.d = b.day),
totals AS (
  SELECT account_id, coalesce(nullif(trim(category_detail), ''), 'SEM_DETALHE') AS product,
    CAST(sum(CASE WHEN category = 'aplicacao_investimento' THEN -amount ELSE 0 END) AS DECIMAL(28,2)) AS invested,
    CAST(sum(CASE WHEN category = 'resgate_investimento' THEN -amount ELSE 0 END) AS DECIMAL(28,2)) AS redeemed
  FROM ledger_transactions
  WHERE category IN ('aplicacao_investimento', 'resgate_investimento')
    AND day >= DATE '2023-03-01' AND day <= DATE '2023-10-31'
  GROUP BY 1, 2)
SELECT t.account_id, t.product, t.invested, t.redeemed, l.balance, l.balance_day
FROM totals t LEFT JOIN latest l ON l.account_id = t.account_id AND l.product = t.product
