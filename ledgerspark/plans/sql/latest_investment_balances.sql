WITH bal AS (
  SELECT account_id, product, day, balance
  FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, product, day ORDER BY change_seq DESC) AS rn
    FROM investment_changes)
  WHERE rn = 1 AND op <> 'delete')
SELECT b.account_id, b.product, b.day AS balance_day, b.balance
FROM bal b
JOIN (SELECT account_id, product, max(day) AS d FROM bal WHERE day <= DATE '2024-12-31' GROUP BY 1, 2) m
  ON m.account_id = b.account_id AND m.product = b.product AND m.d = b.day
