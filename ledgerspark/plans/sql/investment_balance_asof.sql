WITH bal AS (
  SELECT account_id, product, day, balance
  FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, product, day ORDER BY change_seq DESC) AS rn
    FROM investment_changes)
  WHERE rn = 1 AND op <> 'delete'),
probes AS (SELECT DISTINCT account_id, product, day FROM balance_probes),
hit AS (
  SELECT p.account_id, p.product, p.day, b.balance, b.day AS balance_day
  FROM probes p ASOF LEFT JOIN bal b
    ON b.account_id = p.account_id AND b.product = p.product AND p.day >= b.day)
SELECT account_id, product, day, balance, balance_day,
  CASE WHEN balance_day IS NULL THEN NULL ELSE balance_day <> day END AS carried,
  coalesce(balance_day = day, FALSE) AS has_exact
FROM hit
