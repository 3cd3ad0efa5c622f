-- uses: curated_transactions
SELECT channel_id, channel_name
FROM (SELECT channel AS channel_id FROM curated_transactions GROUP BY channel)
-- Display names of the channels.
LEFT JOIN (
    VALUES ('web', 'Portal Web'), ('app', 'Aplicación Móvil'), ('pos', 'Punto de Venta Físico')
) AS names (channel_id, channel_name) USING (channel_id)
