-- Every raw transaction, cleaned, with its place among the copies of its id.
SELECT
    raw.transaction_id,
    raw.user_id,
    raw.merchant_id,
    lower(trim(raw.channel, ' ')) AS channel,
    lower(trim(raw.transaction_type, ' ')) AS transaction_type,
    TRY_CAST(regexp_replace(raw.amount, '[^0-9.]', '', 'g') AS DECIMAL(18, 2)) AS amount,
    upper(trim(raw.currency, ' ')) AS currency,
    CASE
        WHEN regexp_full_match(raw.transaction_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
            THEN try_strptime(raw.transaction_date, '%d/%m/%Y')::DATE
        WHEN regexp_full_match(raw.transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_strptime(raw.transaction_date, '%Y-%m-%d')::DATE
    END AS transaction_date,
    lower(trim(raw.status, ' ')) AS status,
    CASE
        WHEN raw.reference_id IS NOT NULL THEN raw.reference_id
        WHEN lower(trim(raw.transaction_type, ' ')) = 'reversa' THEN 'SIN_REFERENCIA'
    END AS reference_id,
    make_timestamp(epoch_us(raw._ingestion_date)) AS _ingestion_date,
    raw,
    row_number() OVER (
        PARTITION BY raw.transaction_id
        ORDER BY raw._ingestion_date, raw.user_id, raw.merchant_id, raw.channel,
            raw.transaction_type, raw.amount, raw.currency, raw.transaction_date, raw.status,
            raw.reference_id
    ) AS copy_number
FROM raw_transactions AS raw
