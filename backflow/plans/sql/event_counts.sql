SELECT event_type, level, maturity_level, count(*) AS eventos FROM flow_event_log GROUP BY ALL
