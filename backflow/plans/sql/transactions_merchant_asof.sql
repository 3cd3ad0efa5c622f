-- uses: curated_transactions, merchant_history
SELECT
    transaction_id, t.merchant_id, _ingestion_date,
    h.version AS merchant_version, h.status AS merchant_status, risk_level
FROM curated_transactions AS t
LEFT JOIN merchant_history AS h
    ON h.merchant_id = t.merchant_id AND valid_from <= _ingestion_date
    AND coalesce(valid_to, 'infinity') > _ingestion_date
