-- uses: flow_events
SELECT
    flow_name,
    date_trunc('hour', happened_at) AS hour_start,
    coalesce(sum(written), 0)::BIGINT AS rows_written,
    coalesce(sum(dropped), 0)::BIGINT AS rows_dropped,
    count(*) FILTER (status = 'FAILED') AS failures,
    (
        (20000 * rows_written::HUGEINT + rows_written + rows_dropped)
        // nullif(2 * (rows_written + rows_dropped), 0)
    )::DOUBLE / 100 AS tasa_exito_pct
FROM flow_events
WHERE is_progress AND flow_name IS NOT NULL
GROUP BY flow_name, hour_start
