SELECT account_id, fingerprint,
  (CASE WHEN amount < 0 THEN '-' ELSE '' END)
    || translate(format('{:,.2f}', abs(amount)), ',.', '.,') AS amount_text,
  (CASE WHEN amount > 0 THEN '+' WHEN amount < 0 THEN '−' ELSE '' END)
    || translate(format('{:,.2f}', abs(amount)), ',.', '.,') AS amount_signed,
  CASE WHEN balance IS NULL THEN '—'
    ELSE (CASE WHEN balance < 0 THEN '-' ELSE '' END)
      || translate(format('{:,.2f}', abs(balance)), ',.', '.,') END AS balance_text
FROM ledger_transactions
