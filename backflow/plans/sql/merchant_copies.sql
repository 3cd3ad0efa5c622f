-- Every raw merchant, cleaned, with its place among the copies of its id.
SELECT
    raw.merchant_id,
    raw.merchant_name,
    lower(trim(raw.category, ' ')) AS category,
    upper(trim(raw.country, ' ')) AS country,
    CASE
        WHEN regexp_full_match(raw.affiliation_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
            THEN try_strptime(raw.affiliation_date, '%d/%m/%Y')::DATE
        WHEN regexp_full_match(raw.affiliation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_strptime(raw.affiliation_date, '%Y-%m-%d')::DATE
    END AS affiliation_date,
    lower(trim(raw.status, ' ')) AS status,
    lower(trim(raw.risk_level, ' ')) AS risk_level,
    make_timestamp(epoch_us(raw._ingestion_date)) AS _ingestion_date,
    raw,
    row_number() OVER (
        PARTITION BY raw.merchant_id
        ORDER BY raw._ingestion_date, raw.merchant_name, raw.category, raw.country,
            raw.affiliation_date, raw.status, raw.risk_level
    ) AS copy_number
FROM raw_merchants AS raw
