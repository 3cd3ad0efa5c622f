-- uses: curated_transactions, risk_score
SELECT curated_transactions.* EXCLUDE (_ingestion_date), tasa_reversa, score_riesgo
FROM curated_transactions
LEFT JOIN (SELECT *, fecha AS transaction_date FROM risk_score)
    USING (merchant_id, channel, transaction_date)
