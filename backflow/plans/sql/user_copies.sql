-- Every raw user, cleaned, with its place among the copies of its id.
SELECT
    raw.user_id,
    trim(raw.full_name, ' ') AS full_name,
    raw.document_id,
    lower(trim(raw.email, ' ')) AS email,
    raw.phone,
    raw.country,
    lower(trim(raw.segment, ' ')) AS segment,
    CASE
        WHEN regexp_full_match(raw.registration_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
            THEN try_strptime(raw.registration_date, '%d/%m/%Y')::DATE
        WHEN regexp_full_match(raw.registration_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_strptime(raw.registration_date, '%Y-%m-%d')::DATE
    END AS registration_date,
    make_timestamp(epoch_us(raw._ingestion_date)) AS _ingestion_date,
    raw,
    row_number() OVER (
        PARTITION BY raw.user_id
        ORDER BY raw._ingestion_date, raw.full_name, raw.document_id, raw.email, raw.phone,
            raw.country, raw.segment, raw.registration_date
    ) AS copy_number
FROM raw_users AS raw
