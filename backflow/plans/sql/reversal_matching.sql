-- uses: curated_transactions
SELECT
    r.transaction_id,
    r.reference_id,
    r.amount,
    CASE
        WHEN r.reference_id = 'SIN_REFERENCIA' THEN 'no_reference'
        WHEN o.transaction_id IS NULL THEN 'unknown_reference'
        WHEN o.transaction_type IS DISTINCT FROM 'pago' THEN 'not_a_payment'
        WHEN o.user_id <> r.user_id OR o.merchant_id <> r.merchant_id THEN 'other_party'
        WHEN o.currency IS DISTINCT FROM r.currency THEN 'other_currency'
        WHEN r.transaction_date < o.transaction_date THEN 'before_payment'
        WHEN r.amount > o.amount THEN 'exceeds_payment'
        ELSE 'matched'
    END AS outcome,
    o.amount AS original_amount,
    (r.transaction_date - o.transaction_date)::INT AS lag_days
FROM curated_transactions AS r
LEFT JOIN curated_transactions AS o ON o.transaction_id = nullif(r.reference_id, 'SIN_REFERENCIA')
WHERE r.transaction_type = 'reversa'
