WITH obs AS (
  SELECT account_id, day, balance
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY account_id, day
      ORDER BY batch_seq DESC, source_file DESC, page_no DESC, line_no DESC) AS rn
    FROM ledger_daily_balances)
  WHERE rn = 1
  UNION ALL
  SELECT account_id, day, balance FROM ledger_transactions WHERE balance IS NOT NULL),
reported AS (SELECT account_id, day, max(balance) AS balance FROM obs GROUP BY account_id, day),
span AS (SELECT account_id, min(day) AS lo, max(day) AS hi FROM reported GROUP BY 1),
ends AS (
  SELECT s.account_id, CAST(last_day(CAST(m AS DATE)) AS DATE) AS month_end
  FROM span s, LATERAL (SELECT unnest(generate_series(CAST(date_trunc('month', s.lo) AS TIMESTAMP),
                                                      CAST(date_trunc('month', s.hi) AS TIMESTAMP), INTERVAL 1 MONTH)) AS m)),
cash AS (
  SELECT e.account_id, e.month_end, r.balance AS cash, r.day AS cash_day
  FROM ends e ASOF JOIN reported r ON r.account_id = e.account_id AND e.month_end >= r.day),
entered AS (
  SELECT account_id, upper(strip_accents(trim(regexp_replace(product, '\s+', ' ', 'g')))) AS product, day, balance, change_seq
  FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, product, day ORDER BY change_seq DESC) AS rn
    FROM investment_changes)
  WHERE rn = 1 AND op <> 'delete' AND balance IS NOT NULL),
held AS (
  SELECT e.account_id, e.month_end, i.product, arg_max(i.balance, (i.day, i.change_seq)) AS balance
  FROM ends e JOIN entered i ON i.account_id = e.account_id AND i.day <= e.month_end
  GROUP BY ALL),
invested AS (SELECT account_id, month_end, sum(balance) AS invested FROM held GROUP BY ALL)
SELECT account_id, month_end, cash, cash_day, CAST(coalesce(invested, 0) AS DECIMAL(28,2)) AS invested,
  CAST(cash + coalesce(invested, 0) AS DECIMAL(29,2)) AS net_worth
FROM cash LEFT JOIN invested USING (account_id, month_end)
