-- uses: flow_events
SELECT
    happened_at AS "timestamp",
    pipeline_name AS job_name,
    level AS nivel_log,
    message,
    written AS filas_procesadas,
    status AS estado_flujo
FROM flow_events
WHERE status IS NOT NULL
