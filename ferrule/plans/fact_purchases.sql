-- Follows the common table expressions of accepted_feeds.sql.
SELECT purchase_date, supplier_id, product_id, warehouse_id, quantity, price, amount, TIMESTAMP '2024-03-18 12:00:00' AS load_dttm
FROM fact_purchases
