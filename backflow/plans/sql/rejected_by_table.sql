-- uses: flow_events
SELECT flow_name AS tabla_destino, sum(dropped)::BIGINT AS total_rechazados
FROM flow_events
WHERE is_progress AND dropped > 0
GROUP BY ALL
