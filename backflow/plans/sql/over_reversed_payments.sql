-- uses: curated_transactions
SELECT
    p.transaction_id, p.merchant_id, p.user_id, p.currency,
    if(p.status = 'aprobado', p.amount, 0) AS charged_amount,
    count(*) AS reversals,
    sum(r.amount)::DECIMAL(28, 2) AS reversed_amount,
    (reversed_amount - charged_amount)::DECIMAL(28, 2) AS excess_amount
FROM curated_transactions AS p
JOIN curated_transactions AS r ON r.reference_id = p.transaction_id AND r.currency = p.currency
WHERE p.transaction_type = 'pago' AND r.transaction_type = 'reversa' AND r.status = 'aprobado'
GROUP BY p.transaction_id, p.merchant_id, p.user_id, p.currency, charged_amount
HAVING excess_amount > 0
