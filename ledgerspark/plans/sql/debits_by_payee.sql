WITH paid AS (
  SELECT account_id, CAST(date_trunc('month', day) AS DATE) AS month, -amount AS paid,
    array_to_string(list_filter(string_split_regex(description_norm, '\s+'),
      lambda w: w <> '' AND NOT regexp_matches(w, '[0-9]')), ' ') AS payee
  FROM ledger_transactions
  WHERE amount < 0)
SELECT account_id, month, payee, CAST(sum(paid) AS DECIMAL(28,2)) AS debits, count(*) AS payments,
  CAST(sum(paid) AS DOUBLE) / CAST(sum(sum(paid)) OVER (PARTITION BY account_id, month) AS DOUBLE) AS share
FROM paid
GROUP BY account_id, month, payee
