-- Follows the common table expressions of accepted_feeds.sql.
, grouped AS (
    SELECT f.date_id, d.year, d.month, p.brand, p.category, p.country_of_prod, p.analog_eu_brand, c.region, c.segment,
        sum(f.quantity) AS total_quantity, sum(f.amount) AS total_amount,
        CAST(sum(f.price) * 10000 AS HUGEINT) AS price_units, count(f.price) AS priced
    FROM fact_sales f
    JOIN dim_date d ON d.date_id = f.date_id
    JOIN dim_products p ON p.product_id = f.product_id
    JOIN dim_clients c ON c.client_id = f.client_id
    GROUP BY f.date_id, d.year, d.month, p.brand, p.category, p.country_of_prod, p.analog_eu_brand, c.region, c.segment
)
-- mean price in cents, rounded half away from zero with integer arithmetic
SELECT date_id, year, month, brand, category, country_of_prod, analog_eu_brand, region, segment,
    total_quantity, total_amount,
    CASE WHEN priced > 0 THEN
        CAST(sign(price_units) * ((abs(price_units) + 50 * priced) // (100 * priced)) AS DECIMAL(36, 0))
            * CAST(0.01 AS DECIMAL(3, 2))
    END AS avg_price,
    TIMESTAMP '2024-03-18 12:00:00' AS load_dttm
FROM grouped
