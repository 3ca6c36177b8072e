WITH months AS (
  SELECT account_id, month, row_number() OVER (PARTITION BY account_id ORDER BY month) AS place,
    max(month) OVER (PARTITION BY account_id) AS newest
  FROM (SELECT DISTINCT account_id, CAST(date_trunc('month', day) AS DATE) AS month FROM ledger_transactions)),
paid AS (
  SELECT account_id, CAST(date_trunc('month', day) AS DATE) AS month, -amount AS paid,
    array_to_string(list_filter(string_split_regex(description_norm, '\s+'),
      lambda w: w <> '' AND NOT regexp_matches(w, '[0-9]')), ' ') AS payee
  FROM ledger_transactions
  WHERE amount < 0),
numbered AS (
  SELECT *, place - dense_rank() OVER (PARTITION BY account_id, payee ORDER BY month) AS series
  FROM paid JOIN months USING (account_id, month)
  WHERE payee <> '')
SELECT account_id, payee, min(month) AS first_month, max(month) AS last_month,
  count(DISTINCT month) AS months, count(*) AS payments, CAST(sum(paid) AS DECIMAL(28,2)) AS debits,
  min(paid) AS lowest, max(paid) AS highest, max(month) = max(newest) AS ongoing
FROM numbered
GROUP BY account_id, payee, series
HAVING count(DISTINCT month) >= 3
