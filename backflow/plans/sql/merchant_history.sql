-- uses: merchant_copies
WITH loads AS (
    SELECT *, (merchant_name, category, country, affiliation_date, status, risk_level) AS content
    FROM merchant_copies
    WHERE merchant_id IS NOT NULL AND merchant_name IS NOT NULL
    QUALIFY copy_number = min(copy_number) OVER (PARTITION BY merchant_id, _ingestion_date)
), changes AS (
    SELECT * FROM loads
    QUALIFY content IS DISTINCT FROM
        lag(content) OVER (PARTITION BY merchant_id ORDER BY _ingestion_date)
)
SELECT
    merchant_id, merchant_name, category, country, affiliation_date, status, risk_level,
    row_number() OVER in_order::INT AS version,
    _ingestion_date AS valid_from,
    lead(_ingestion_date) OVER in_order AS valid_to,
    valid_to IS NULL AS is_current
FROM changes
WINDOW in_order AS (PARTITION BY merchant_id ORDER BY _ingestion_date)
