SELECT account_id, product, day, balance
FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id, product, day ORDER BY change_seq DESC) AS rn
  FROM investment_changes)
WHERE rn = 1 AND op <> 'delete'
