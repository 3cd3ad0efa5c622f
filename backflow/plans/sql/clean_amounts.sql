-- uses: transaction_copies
SELECT
    transaction_id,
    raw.amount AS raw_amount,
    amount,
    if(regexp_matches(raw.amount, '^[^0-9]*[-(]'), -amount, amount) AS signed_amount
FROM transaction_copies
