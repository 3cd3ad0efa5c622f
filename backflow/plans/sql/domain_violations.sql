-- uses: curated_transactions, curated_merchants, curated_users
SELECT entity, column_name, bad_value, count(*) AS row_count
FROM (
    SELECT 'transactions', 'currency', currency, ['PEN', 'USD', 'COP', 'MXN', 'CLP', 'ARS']
    FROM curated_transactions
    UNION ALL
    SELECT 'transactions', 'channel', channel, ['web', 'app', 'pos'] FROM curated_transactions
    UNION ALL
    SELECT 'transactions', 'transaction_type', transaction_type, ['pago', 'reversa', 'retiro']
    FROM curated_transactions
    UNION ALL
    SELECT 'transactions', 'status', status, ['aprobado', 'rechazado', 'pendiente']
    FROM curated_transactions
    UNION ALL
    SELECT 'merchants', 'country', country, ['PE', 'CO', 'MX', 'CL', 'AR'] FROM curated_merchants
    UNION ALL
    SELECT 'users', 'country', country, ['PE', 'CO', 'MX', 'CL', 'AR'] FROM curated_users
) AS checked (entity, column_name, bad_value, allowed)
WHERE NOT list_contains(allowed, bad_value)
GROUP BY ALL
