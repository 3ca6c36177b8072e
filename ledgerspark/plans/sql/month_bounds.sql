SELECT DISTINCT day,
  CAST(date_trunc('month', day) AS DATE) AS month_start,
  last_day(day) AS month_end,
  CAST(date_trunc('month', day) + INTERVAL 1 MONTH AS DATE) AS next_month,
  CAST(date_trunc('month', day) - INTERVAL 1 MONTH AS DATE) AS prev_month
FROM ledger_transactions
