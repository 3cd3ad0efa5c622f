-- uses: judged_records
SELECT
    source_name,
    rule_name,
    count(copy_number) AS checked,
    count(*) FILTER (list_contains(string_split(failed_rules, ','), rule_name)) AS failed,
    count(*) FILTER (failed_rules = rule_name) AS failed_alone
FROM (
    VALUES
        ('transactions', 'transaction_id_valido'), ('transactions', 'user_id_valido'),
        ('transactions', 'merchant_id_valido'), ('transactions', 'monto_positivo'),
        ('transactions', 'fecha_valida'),
        ('merchants', 'merchant_id_valido'), ('merchants', 'nombre_valido'),
        ('users', 'user_id_valido'), ('users', 'email_valido')
) AS rules (source_name, rule_name)
LEFT JOIN (SELECT * FROM judged_records WHERE copy_number = 1) USING (source_name)
GROUP BY ALL
