-- uses: severity_by_load
SELECT
    *,
    lag(severidad, 1, 'NORMAL') OVER (
        PARTITION BY merchant_id, channel, currency, fecha ORDER BY alerted_at
    ) AS previous_severidad
FROM severity_by_load
QUALIFY severidad <> previous_severidad
