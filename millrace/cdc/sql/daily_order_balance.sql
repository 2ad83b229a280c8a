-- uses: change_effects
WITH effects AS (SELECT * FROM change_effects WHERE source_table = 'orders'), live AS (
    SELECT balance_date, status, amount
    FROM (SELECT DISTINCT changed_at::DATE AS balance_date FROM effects)
    JOIN effects ON changed_at::DATE <= balance_date
    QUALIFY row_number() OVER (PARTITION BY balance_date, id ORDER BY kafka_partition DESC, kafka_offset DESC) = 1
        AND NOT deleted
)
SELECT balance_date, status, count(*) AS order_count, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS total_amount
FROM live
GROUP BY ALL
