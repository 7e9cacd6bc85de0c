-- Load rules of the six warehouse feeds, one row per checked column:
-- kind (text, date, decimal), max_len for text, not_null, and the integer
-- digits a decimal(p,4) column allows (p - 4).
WITH rules(feed, column_name, kind, max_len, not_null, int_digits) AS (
    VALUES
        ('feed_sales', 'doc_id', 'text', 100, false, NULL),
        ('feed_sales', 'doc_date', 'date', NULL, false, NULL),
        ('feed_sales', 'client_code', 'text', 100, false, NULL),
        ('feed_sales', 'product_code', 'text', 100, false, NULL),
        ('feed_sales', 'warehouse_code', 'text', 100, false, NULL),
        ('feed_sales', 'quantity', 'decimal', NULL, false, 11),
        ('feed_sales', 'price', 'decimal', NULL, false, 11),
        ('feed_sales', 'amount', 'decimal', NULL, false, 14),
        ('feed_purchases', 'doc_date', 'date', NULL, false, NULL),
        ('feed_purchases', 'quantity', 'decimal', NULL, false, 11),
        ('feed_purchases', 'price', 'decimal', NULL, false, 11),
        ('feed_purchases', 'amount', 'decimal', NULL, false, 18),
        ('feed_clients', 'client_code', 'text', 100, false, NULL),
        ('feed_products', 'product_code', 'text', 100, true, NULL),
        ('feed_warehouses', 'warehouse_code', 'text', 100, false, NULL),
        ('feed_suppliers', 'supplier_code', 'text', NULL, true, NULL)
),
cells AS (
    SELECT 'feed_sales' AS feed, file_name, line_no, column_name, value
    FROM feed_sales UNPIVOT INCLUDE NULLS (value FOR column_name IN (doc_id, doc_date, client_code, client_name, product_code, product_name, warehouse_code, quantity, price, amount))
    UNION ALL
    SELECT 'feed_purchases' AS feed, file_name, line_no, column_name, value
    FROM feed_purchases UNPIVOT INCLUDE NULLS (value FOR column_name IN (purchase_doc, doc_date, supplier_code, product_code, warehouse_code, quantity, price, amount))
    UNION ALL
    SELECT 'feed_clients' AS feed, file_name, line_no, column_name, value
    FROM feed_clients UNPIVOT INCLUDE NULLS (value FOR column_name IN (client_code, client_name, region, segment, email))
    UNION ALL
    SELECT 'feed_products' AS feed, file_name, line_no, column_name, value
    FROM feed_products UNPIVOT INCLUDE NULLS (value FOR column_name IN (product_code, product_name, category, brand, analog_eu_brand, technical_params, country_of_prod))
    UNION ALL
    SELECT 'feed_warehouses' AS feed, file_name, line_no, column_name, value
    FROM feed_warehouses UNPIVOT INCLUDE NULLS (value FOR column_name IN (warehouse_code, warehouse_name, city, country, warehouse_type))
    UNION ALL
    SELECT 'feed_suppliers' AS feed, file_name, line_no, column_name, value
    FROM feed_suppliers UNPIVOT INCLUDE NULLS (value FOR column_name IN (supplier_code, supplier_name, country, city))
),
checked AS (
    SELECT c.feed, c.file_name, c.line_no, c.column_name, c.value,
        CASE
            WHEN r.not_null AND c.value IS NULL THEN 'null'
            WHEN r.kind = 'text' AND length(c.value) > r.max_len THEN 'too_long'
            WHEN r.kind = 'date' AND c.value IS NOT NULL
                AND NOT (regexp_full_match(c.value, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                         AND try_strptime(c.value, '%Y-%m-%d') IS NOT NULL) THEN 'bad_date'
            WHEN r.kind = 'decimal' AND c.value IS NOT NULL
                AND NOT regexp_full_match(c.value, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN 'bad_number'
            -- integer digits after rounding to four places, half away from zero
            WHEN r.kind = 'decimal' AND c.value IS NOT NULL
                AND (length(ltrim(regexp_extract(c.value, '([0-9]+)', 1), '0')) > r.int_digits
                     OR (length(ltrim(regexp_extract(c.value, '([0-9]+)', 1), '0')) = r.int_digits
                         AND regexp_full_match(ltrim(regexp_extract(c.value, '([0-9]+)', 1), '0'), '9+')
                         AND regexp_matches(regexp_extract(c.value, '\.([0-9]+)', 1), '^9999[5-9]'))) THEN 'overflow'
        END AS reason
    FROM cells c
    JOIN rules r ON r.feed = c.feed AND r.column_name = c.column_name
),
bad AS (
    SELECT * FROM checked WHERE reason IS NOT NULL
),
file_rows AS (
    SELECT 'feed_sales' AS feed, file_name FROM feed_sales
    UNION ALL
    SELECT 'feed_purchases' AS feed, file_name FROM feed_purchases
    UNION ALL
    SELECT 'feed_clients' AS feed, file_name FROM feed_clients
    UNION ALL
    SELECT 'feed_products' AS feed, file_name FROM feed_products
    UNION ALL
    SELECT 'feed_warehouses' AS feed, file_name FROM feed_warehouses
    UNION ALL
    SELECT 'feed_suppliers' AS feed, file_name FROM feed_suppliers
),
per_file AS (
    SELECT feed, file_name, count(*) AS rows_in_file FROM file_rows GROUP BY feed, file_name
),
rejected AS (
    SELECT DISTINCT feed, file_name FROM bad
)
SELECT p.feed,
    count(*) AS files_total,
    count(r.file_name) AS files_rejected,
    coalesce(sum(CASE WHEN r.file_name IS NULL THEN p.rows_in_file END), 0)::BIGINT AS rows_loaded,
    coalesce(sum(CASE WHEN r.file_name IS NOT NULL THEN p.rows_in_file END), 0)::BIGINT AS rows_rejected
FROM per_file p
LEFT JOIN rejected r ON r.feed = p.feed AND r.file_name = p.file_name
GROUP BY p.feed
