-- uses: flow_events
SELECT
    happened_at::DATE AS fecha_ejecucion,
    flow_name AS tabla,
    coalesce(sum(written), 0)::BIGINT AS filas_procesadas
FROM flow_events
WHERE is_progress AND flow_name IS NOT NULL
GROUP BY ALL
