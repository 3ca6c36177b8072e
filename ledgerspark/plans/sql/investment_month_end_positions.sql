WITH bal AS (
  SELECT account_id, product, day, balance
  FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, product, day ORDER BY change_seq DESC) AS rn
    FROM investment_changes)
  WHERE rn = 1 AND op <> 'delete' AND day <= DATE '2025-12-31'),
firsts AS (SELECT account_id, product, min(day) AS first_day FROM bal GROUP BY 1, 2),
ends AS (
  SELECT f.account_id, f.product, CAST(last_day(CAST(m AS DATE)) AS DATE) AS month_end
  FROM firsts f,
    LATERAL (SELECT unnest(generate_series(CAST(date_trunc('month', f.first_day) AS TIMESTAMP),
                                            TIMESTAMP '2025-12-01', INTERVAL 1 MONTH)) AS m))
SELECT e.account_id, e.product, e.month_end, b.balance, b.day AS balance_day
FROM ends e ASOF JOIN bal b
  ON b.account_id = e.account_id AND b.product = e.product AND e.month_end >= b.day
WHERE e.month_end <= DATE '2025-12-31'
