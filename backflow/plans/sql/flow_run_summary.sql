-- uses: flow_events
SELECT
    update_id,
    min(happened_at) AS started_at,
    max(happened_at) AS ended_at,
    last(run_state ORDER BY happened_at, id) FILTER (run_state IS NOT NULL) AS final_state,
    count(DISTINCT flow_name) FILTER (is_progress) AS flows,
    count(DISTINCT flow_name) FILTER (is_progress AND status = 'FAILED') AS failed_flows,
    coalesce(sum(written) FILTER (is_progress), 0)::BIGINT AS rows_written,
    coalesce(sum(dropped) FILTER (is_progress), 0)::BIGINT AS rows_dropped
FROM flow_events
WHERE update_id IS NOT NULL
GROUP BY update_id
