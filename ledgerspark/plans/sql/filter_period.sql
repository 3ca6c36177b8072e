WITH p AS (
  SELECT request_id, account_id, as_of,
    CASE WHEN regexp_full_match(start_text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
      THEN CAST(try_strptime(split_part(start_text, '-', 1) || '-' || lpad(split_part(start_text, '-', 2), 2, '0')
           || '-' || lpad(split_part(start_text, '-', 3), 2, '0'), '%Y-%m-%d') AS DATE) END AS s,
    CASE WHEN regexp_full_match(end_text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
      THEN CAST(try_strptime(split_part(end_text, '-', 1) || '-' || lpad(split_part(end_text, '-', 2), 2, '0')
           || '-' || lpad(split_part(end_text, '-', 3), 2, '0'), '%Y-%m-%d') AS DATE) END AS e
  FROM report_requests),
r AS (
  SELECT request_id, account_id,
    CASE WHEN s IS NULL AND e IS NULL THEN CAST(as_of - INTERVAL 29 DAY AS DATE)
         WHEN s IS NULL THEN e WHEN e IS NULL THEN s ELSE least(s, e) END AS lo,
    CASE WHEN s IS NULL AND e IS NULL THEN as_of
         WHEN s IS NULL THEN e WHEN e IS NULL THEN s ELSE greatest(s, e) END AS hi
  FROM p)
SELECT r.request_id, r.account_id, t.fingerprint, t.day, t.amount
FROM r JOIN ledger_transactions t ON t.account_id = r.account_id AND t.day BETWEEN r.lo AND r.hi
