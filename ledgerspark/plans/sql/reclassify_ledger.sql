-- Old and new category of every stored row that a longer list of rules changes.
WITH rules(priority, keyword, category) AS (
    VALUES (1, 'RESGATE', 'resgate_investimento'), (2, 'APLICACAO', 'aplicacao_investimento'),
           (3, 'PIX', 'pix'), (4, 'SAQUE', 'saque'), (5, 'TARIFA', 'tarifa')
),
matched AS (
    SELECT t.account_id, t.fingerprint, min_by(r.category, r.priority) AS category,
           min_by(trim(substr(t.description_norm, strpos(t.description_norm, r.keyword) + length(r.keyword))), r.priority) AS detail
    FROM ledger_transactions t JOIN rules r ON contains(t.description_norm, r.keyword)
    GROUP BY ALL
)
SELECT t.account_id, t.fingerprint, t.category AS old_category, t.category_detail AS old_detail,
       m.category AS category, m.detail AS category_detail
FROM ledger_transactions t LEFT JOIN matched m USING (account_id, fingerprint)
WHERE t.category IS DISTINCT FROM m.category OR t.category_detail IS DISTINCT FROM m.detail
