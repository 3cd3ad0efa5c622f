-- uses: transaction_copies
SELECT
    CASE
        WHEN raw.amount IS NULL THEN 'missing'
        WHEN amount IS NULL THEN 'unreadable'
        WHEN amount = 0 THEN 'zero'
        WHEN regexp_matches(raw.amount, '[-(]') THEN 'sign_lost'
        WHEN regexp_matches(trim(raw.amount, ' '), ',[0-9][0-9]?$') THEN 'decimal_comma'
        WHEN regexp_replace(raw.amount, '[^0-9.]', '', 'g') LIKE '.%' THEN 'leading_dot'
        WHEN regexp_replace(raw.amount, '[^0-9.]', '', 'g') <> raw.amount THEN 'decorated'
        ELSE 'plain'
    END AS finding,
    currency,
    count(*) AS row_count,
    sum(amount)::DECIMAL(28, 2) AS cleaned_total,
    min(raw.amount) AS example
FROM transaction_copies
GROUP BY ALL
