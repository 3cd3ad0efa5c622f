-- uses: flow_status_feed
SELECT date_trunc('minute', "timestamp") AS minuto, filas_procesadas FROM flow_status_feed
