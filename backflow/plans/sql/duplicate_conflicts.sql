-- uses: transaction_copies
SELECT
    transaction_id,
    count(*) AS copies,
    count(DISTINCT (
        user_id, merchant_id, channel, transaction_type, amount, currency, transaction_date, status,
        reference_id
    )) AS versions,
    concat_ws(
        ',',
        if(count(DISTINCT [user_id]) > 1, 'user_id', NULL),
        if(count(DISTINCT [merchant_id]) > 1, 'merchant_id', NULL),
        if(count(DISTINCT [channel]) > 1, 'channel', NULL),
        if(count(DISTINCT [transaction_type]) > 1, 'transaction_type', NULL),
        if(count(DISTINCT [amount]) > 1, 'amount', NULL),
        if(count(DISTINCT [currency]) > 1, 'currency', NULL),
        if(count(DISTINCT [transaction_date]) > 1, 'transaction_date', NULL),
        if(count(DISTINCT [status]) > 1, 'status', NULL),
        if(count(DISTINCT [reference_id]) > 1, 'reference_id', NULL)
    ) AS differing_columns,
    min(_ingestion_date) AS first_seen,
    max(_ingestion_date) AS last_seen
FROM transaction_copies
WHERE transaction_id IS NOT NULL
GROUP BY transaction_id
HAVING versions > 1
