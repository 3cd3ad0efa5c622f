-- uses: curated_transactions
SELECT
    channel,
    merchant_id,
    count(*) AS reversas_estimate,
    sum(count(*)) OVER (PARTITION BY channel)::BIGINT AS channel_reversas
FROM curated_transactions
WHERE transaction_type = 'reversa'
GROUP BY channel, merchant_id
QUALIFY reversas_estimate >= 0.005 * channel_reversas
