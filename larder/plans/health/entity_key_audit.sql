-- Transaction keys that their dimension lacks, and their standard form.
WITH used (entity, prefix, raw_key) AS (
    SELECT 'customer', 'C', customer_id FROM raw_transactions
    UNION ALL
    SELECT 'product', 'P', product_id FROM raw_transactions
),
known (entity, raw_key) AS (
    SELECT 'customer', customer_id FROM raw_customers
    UNION ALL
    SELECT 'product', product_id FROM raw_products
),
orphans AS (
    SELECT
        entity, prefix, raw_key, count(*) AS row_count,
        ltrim(regexp_extract(raw_key, '[0-9]+'), '0') AS number
    FROM used ANTI JOIN known USING (entity, raw_key)
    WHERE raw_key IS NOT NULL
    GROUP BY ALL
),
formatted AS (
    SELECT
        entity, raw_key, row_count,
        CASE WHEN regexp_full_match(raw_key, ' *[' || prefix || lower(prefix) || ']?[0-9]+ *')
            THEN prefix || lpad(number, greatest(length(number), 5)::INT, '0')
        END AS formatted_key
    FROM orphans
)
SELECT
    *,
    EXISTS (FROM known k WHERE k.entity = f.entity AND k.raw_key = f.formatted_key) AS repairable
FROM formatted f
