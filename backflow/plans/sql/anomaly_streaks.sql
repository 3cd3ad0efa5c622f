-- uses: anomalies
WITH starts AS (
    SELECT DISTINCT merchant_id, channel, fecha
    FROM anomalies AS today
    WHERE NOT EXISTS (
        SELECT 1 FROM anomalies
        WHERE merchant_id = today.merchant_id AND channel IS NOT DISTINCT FROM today.channel
            AND fecha = today.fecha - 1
    )
), assigned AS (
    SELECT *, (
        SELECT max(fecha) FROM starts
        WHERE merchant_id = today.merchant_id AND channel IS NOT DISTINCT FROM today.channel
            AND fecha <= today.fecha
    ) AS first_day
    FROM anomalies AS today
)
SELECT
    merchant_id, channel, first_day,
    max(fecha) AS last_day,
    count(DISTINCT fecha)::INT AS days,
    sum(total_transactions)::BIGINT AS total_transactions,
    sum(total_reversas)::BIGINT AS total_reversas,
    max(tasa_reversa) AS peak_tasa,
    arg_max(severidad, tasa_reversa) AS peak_severidad
FROM assigned
GROUP BY ALL
