-- uses: flow_status_feed
SELECT message, count(filas_procesadas) AS reportes FROM flow_status_feed GROUP BY ALL
