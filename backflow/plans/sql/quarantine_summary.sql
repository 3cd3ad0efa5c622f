-- uses: judged_records
SELECT
    source_name AS fuente_origen,
    reason AS motivo_rechazo,
    count(*) AS cantidad_registros,
    max(_ingestion_date) AS ultimo_incidente
FROM judged_records
WHERE reason IS NOT NULL
GROUP BY ALL
