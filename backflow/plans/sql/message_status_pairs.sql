-- uses: flow_status_feed
SELECT DISTINCT message, estado_flujo FROM flow_status_feed
