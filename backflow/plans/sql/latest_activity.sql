-- uses: flow_status_feed
SELECT DISTINCT date_trunc('second', "timestamp") AS segundo FROM flow_status_feed
