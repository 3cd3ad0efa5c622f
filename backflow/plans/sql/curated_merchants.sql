-- uses: merchant_copies
SELECT
    merchant_id, merchant_name, category, country, affiliation_date, status, risk_level,
    _ingestion_date
FROM merchant_copies
WHERE copy_number = 1 AND merchant_id IS NOT NULL AND merchant_name IS NOT NULL
