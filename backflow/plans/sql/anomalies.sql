-- Leaves out the time of the run.
-- uses: risk_kpis
SELECT
    * EXCLUDE (currency, total_amount, monto_aprobado, avg_amount, risk_level),
    CASE
        WHEN tasa_reversa >= 0.30 THEN 'CRITICA'
        WHEN tasa_reversa >= 0.15 THEN 'ALTA'
        WHEN tasa_reversa >= 0.05 THEN 'MEDIA'
        ELSE 'NORMAL'
    END AS severidad
FROM risk_kpis
WHERE tasa_reversa >= 0.05
