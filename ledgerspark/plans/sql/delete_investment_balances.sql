WITH last AS (
  SELECT account_id, product, day, op, change_seq
  FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, product, day ORDER BY change_seq DESC) AS rn
    FROM investment_changes)
  WHERE rn = 1)
SELECT l.account_id, l.product, l.day,
  (SELECT u.balance FROM investment_changes u
   WHERE u.account_id = l.account_id AND u.product = l.product AND u.day = l.day
     AND u.op = 'upsert' AND u.change_seq < l.change_seq
   ORDER BY u.change_seq DESC LIMIT 1) AS removed_balance,
  l.change_seq AS deleted_seq
FROM last l
WHERE l.op = 'delete'
  AND EXISTS (SELECT 1 FROM investment_changes u
              WHERE u.account_id = l.account_id AND u.product = l.product AND u.day = l.day
                AND u.op = 'upsert' AND u.change_seq < l.change_seq)
