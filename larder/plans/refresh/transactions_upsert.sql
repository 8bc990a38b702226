-- Each transaction's last accepted delivery.
SELECT * FROM raw_transactions
WHERE length(transaction_id) <= 20 AND length(customer_id) <= 10 AND length(product_id) <= 10
    AND coalesce(length(merchant_category), 0) <= 50
    AND NOT isnan(amount) AND event_timestamp IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY created_timestamp DESC NULLS LAST, amount DESC, event_timestamp DESC,
        customer_id DESC, product_id DESC, merchant_category DESC NULLS LAST
) = 1
