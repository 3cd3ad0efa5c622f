-- uses: flow_events
SELECT ((20000 * good + seen) // nullif(2 * seen, 0))::DOUBLE / 100 AS tasa_exito_pct
FROM (
    SELECT sum(written) AS good, sum(written) + sum(dropped) AS seen
    FROM flow_events
    WHERE is_progress
)
