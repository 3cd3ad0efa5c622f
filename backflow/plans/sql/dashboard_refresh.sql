-- uses: event_counts, flow_status_feed, rows_by_minute, log_levels_by_status
-- uses: row_reports_by_message, latest_activity, message_status_pairs
SELECT
    'event_counts' AS dataset, count(*) AS total_filas, sum(eventos)::BIGINT AS measure_total,
    NULL::TIMESTAMP AS latest_at
FROM event_counts
UNION ALL
SELECT 'flow_status_feed', count(*), sum(filas_procesadas)::BIGINT, max("timestamp")
FROM flow_status_feed
UNION ALL
SELECT 'rows_by_minute', count(*), sum(filas_procesadas)::BIGINT, max(minuto) FROM rows_by_minute
UNION ALL
SELECT 'log_levels_by_status', count(*), sum(niveles)::BIGINT, NULL FROM log_levels_by_status
UNION ALL
SELECT 'row_reports_by_message', count(*), sum(reportes)::BIGINT, NULL FROM row_reports_by_message
UNION ALL
SELECT 'latest_activity', count(*), NULL, max(segundo) FROM latest_activity
UNION ALL
SELECT 'message_status_pairs', count(*), NULL, NULL FROM message_status_pairs
