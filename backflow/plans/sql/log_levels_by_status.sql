-- uses: flow_status_feed
SELECT estado_flujo, count(DISTINCT nivel_log) AS niveles FROM flow_status_feed GROUP BY ALL
