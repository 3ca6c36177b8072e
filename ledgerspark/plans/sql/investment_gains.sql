WITH current AS (
  SELECT account_id, upper(strip_accents(trim(regexp_replace(product, '\s+', ' ', 'g')))) AS product, day, balance, change_seq
  FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, product, day ORDER BY change_seq DESC) AS rn
    FROM investment_changes)
  WHERE rn = 1 AND op <> 'delete' AND balance IS NOT NULL),
balances AS (
  SELECT account_id, product, day, arg_max(balance, change_seq) AS balance
  FROM current GROUP BY ALL),
spans AS (
  SELECT account_id, product, day AS closing_day, balance AS closing_balance,
    lag(day) OVER w AS opening_day, lag(balance) OVER w AS opening_balance
  FROM balances WINDOW w AS (PARTITION BY account_id, product ORDER BY day)),
moves AS (
  SELECT account_id, day, amount,
    upper(strip_accents(trim(coalesce(nullif(trim(category_detail), ''), 'SEM_DETALHE')))) AS product
  FROM ledger_transactions
  WHERE category IN ('aplicacao_investimento', 'resgate_investimento')),
sums AS (
  SELECT s.*,
    CASE WHEN (SELECT max(t.day) FROM ledger_transactions t WHERE t.account_id = s.account_id)
        >= date_trunc('month', closing_day)
      THEN coalesce((SELECT sum(-m.amount) FROM moves m WHERE m.account_id = s.account_id AND m.product = s.product
        AND m.day > s.opening_day AND m.day <= s.closing_day), 0) END AS contributed
  FROM spans s WHERE opening_day IS NOT NULL)
SELECT account_id, product, opening_day, closing_day, opening_balance, closing_balance,
  CAST(contributed AS DECIMAL(28,2)) AS contributed,
  CAST(closing_balance - opening_balance - contributed AS DECIMAL(29,2)) AS gain
FROM sums
