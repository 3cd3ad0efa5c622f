-- uses: curated_merchants, curated_users
SELECT entity, entity_id, country, coalesce(code, upper(trim(country, ' '))) AS country_iso
FROM (
    SELECT 'merchants' AS entity, merchant_id AS entity_id, country FROM curated_merchants
    UNION ALL
    SELECT 'users', user_id, country FROM curated_users
)
-- Two-letter codes by lower-case country name.
LEFT JOIN (
    VALUES ('peru', 'PE'), ('perú', 'PE'), ('colombia', 'CO'), ('mexico', 'MX'), ('méxico', 'MX'),
        ('chile', 'CL'), ('argentina', 'AR')
) AS codes (spelling, code) ON spelling = lower(trim(country, ' '))
