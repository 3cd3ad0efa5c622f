-- Every raw record of any source, with the rules that it fails and its quarantine reason, if any.
-- uses: transaction_copies, merchant_copies, user_copies
SELECT
    'transactions' AS source_name, transaction_id AS record_key, raw.source_file, _ingestion_date,
    copy_number,
    concat_ws(
        ',',
        if(transaction_id IS NULL, 'transaction_id_valido', NULL),
        if(user_id IS NULL, 'user_id_valido', NULL),
        if(merchant_id IS NULL, 'merchant_id_valido', NULL),
        if(amount > 0, NULL, 'monto_positivo'),
        if(transaction_date IS NULL, 'fecha_valida', NULL)
    ) AS failed_rules,
    CASE
        WHEN transaction_id IS NULL OR user_id IS NULL OR merchant_id IS NULL OR amount = 0
            THEN 'Campos clave nulos o monto inválido'
    END AS reason
FROM transaction_copies
UNION ALL
SELECT
    'merchants', merchant_id, raw.source_file, _ingestion_date, copy_number,
    concat_ws(
        ',',
        if(merchant_id IS NULL, 'merchant_id_valido', NULL),
        if(merchant_name IS NULL, 'nombre_valido', NULL)
    ),
    if(merchant_id IS NULL OR merchant_name IS NULL, 'Comercio sin ID o sin Nombre', NULL)
FROM merchant_copies
UNION ALL
SELECT
    'users', user_id, raw.source_file, _ingestion_date, copy_number,
    concat_ws(
        ',', if(user_id IS NULL, 'user_id_valido', NULL), if(email IS NULL, 'email_valido', NULL)
    ),
    if(user_id IS NULL OR email IS NULL, 'Usuario sin ID o sin Email', NULL)
FROM user_copies
