-- uses: risk_score, curated_merchants
SELECT risk_score.*, merchant_name, category, country, risk_level
FROM risk_score
LEFT JOIN curated_merchants USING (merchant_id)
