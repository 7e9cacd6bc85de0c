-- Follows the common table expressions of accepted_feeds.sql.
, sold AS (
    SELECT product_id, avg(price) AS avg_price, sum(amount) AS amount, sum(quantity) AS quantity
    FROM fact_sales WHERE product_id IS NOT NULL GROUP BY product_id
),
bought AS (
    SELECT product_id, avg(price) AS avg_price, sum(amount) AS amount, sum(quantity) AS quantity
    FROM fact_purchases GROUP BY product_id
)
SELECT p.product_id, p.product_code, p.product_name, p.brand, p.category, p.country_of_prod,
    CAST(coalesce(s.avg_price, 0) AS DOUBLE) AS avg_sales_price,
    CAST(coalesce(b.avg_price, 0) AS DOUBLE) AS avg_purchase_price,
    CAST(coalesce(s.avg_price, 0) AS DOUBLE) - CAST(coalesce(b.avg_price, 0) AS DOUBLE) AS avg_margin_per_unit,
    coalesce(s.amount, 0) AS total_sales_amount, coalesce(b.amount, 0) AS total_purchase_amount,
    coalesce(s.quantity, 0) AS total_sales_quantity, coalesce(b.quantity, 0) AS total_purchase_quantity,
    TIMESTAMP '2024-03-18 12:00:00' AS load_dttm
FROM dim_products p
LEFT JOIN sold s ON s.product_id = p.product_id
LEFT JOIN bought b ON b.product_id = p.product_id
