WITH
-- Every raw row with its typed values added.
order_rows AS (
    SELECT *,
        if(regexp_full_match(order_purchase_timestamp, '$time'),
           TRY_CAST(left(trim(order_purchase_timestamp), 26) AS TIMESTAMP), NULL) AS purchase_at
    FROM raw_orders
),
item_rows AS (
    SELECT *,
        if(regexp_full_match(price, '$number'),
           TRY_CAST(trim(price) AS DOUBLE), NULL) AS price_number,
        if(regexp_full_match(freight_value, '$number'),
           TRY_CAST(trim(freight_value) AS DOUBLE), NULL) AS freight,
        if(regexp_full_match(shipping_limit_date, '$time'),
           TRY_CAST(left(trim(shipping_limit_date), 26) AS TIMESTAMP), NULL) AS ship_by,
        if(abs(price_number) < 1e9,
           (TRY_CAST(trim(price) AS DECIMAL(18, 2)) * 100)::BIGINT, NULL) AS price_cents,
        if(abs(freight) < 1e9,
           (TRY_CAST(trim(freight_value) AS DECIMAL(18, 2)) * 100)::BIGINT, NULL) AS freight_cents
    FROM raw_items
),
payment_rows AS (
    SELECT *,
        if(regexp_full_match(payment_value, '$number'),
           TRY_CAST(trim(payment_value) AS DOUBLE), NULL) AS amount,
        if(abs(amount) < 1e9,
           (TRY_CAST(trim(payment_value) AS DECIMAL(18, 2)) * 100)::BIGINT, NULL) AS cents
    FROM raw_payments
),
product_rows AS (
    SELECT *,
        if(regexp_full_match(product_weight_g, '$number'),
           TRY_CAST(trim(product_weight_g) AS DOUBLE), NULL) AS weight_g
    FROM raw_products
),
location_rows AS (
    SELECT *,
        if(regexp_full_match(lat, '$number'),
           TRY_CAST(trim(lat) AS DOUBLE), NULL) AS latitude,
        if(regexp_full_match(lng, '$number'),
           TRY_CAST(trim(lng) AS DOUBLE), NULL) AS longitude
    FROM raw_geolocation
),
scored_rows AS (
    SELECT review_id, order_id, TRY_CAST(review_score AS INTEGER) AS score
    FROM raw_reviews
    WHERE review_id IS NOT NULL AND order_id IS NOT NULL
      AND regexp_full_match(review_score, ' *[1-5] *')
),
-- The rows that the strict logistics views keep.
readable_reviews AS (
    SELECT review_id, order_id, TRY_CAST(trim(review_score) AS INTEGER) AS score,
           review_comment_title, review_comment_message,
           TRY_CAST(trim(review_creation_date) AS TIMESTAMP) AS creation_date
    FROM raw_reviews
    WHERE (review_score IS NULL
           OR regexp_full_match(review_score, ' *[+-]?[0-9]+ *') AND score IS NOT NULL)
      AND (review_creation_date IS NULL
           OR strftime(creation_date, '%Y-%m-%d %H:%M:%S') = trim(review_creation_date, ' '))
),
readable_locations AS (
    SELECT zip_code, exact_lat AS latitude, exact_lng AS longitude, city, state
    FROM (
        SELECT *, if(isfinite(latitude), TRY_CAST(trim(lat) AS DECIMAL(38, 20)), NULL) AS exact_lat,
               if(isfinite(longitude), TRY_CAST(trim(lng) AS DECIMAL(38, 20)), NULL) AS exact_lng
        FROM location_rows
    )
    WHERE (lat IS NULL) = (exact_lat IS NULL) AND (lng IS NULL) = (exact_lng IS NULL)
),
-- Sales: as Silver has them, with finite amounts only, and joined to orders and payments.
clean_lines AS (
    SELECT * REPLACE (price_number AS price)
    FROM item_rows
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND price_number IS NOT NULL
),
finite_sales AS (
    SELECT * REPLACE (if(isfinite(freight), freight, NULL) AS freight)
    FROM clean_lines
    WHERE isfinite(price)
),
sales_counts AS (SELECT product_id, count(*) AS total_sales FROM clean_lines GROUP BY ALL),
joined_sales AS (
    SELECT *,
        list_filter([
            if(order_purchase_timestamp IS NOT NULL AND purchase_at IS NULL,
               'order_purchase_timestamp', NULL),
            if(payment_value IS NOT NULL AND amount IS NULL, 'payment_value', NULL),
            if(price_number IS NULL, 'price', NULL),
            if(freight_value IS NOT NULL AND freight IS NULL, 'freight_value', NULL)
        ], lambda name: name IS NOT NULL) AS unreadable_columns
    FROM order_rows JOIN item_rows USING (order_id) JOIN payment_rows USING (order_id)
    WHERE price <> '' AND order_status <> 'canceled'
),
valid_sales AS (
    SELECT order_id, customer_id, order_status, purchase_at, product_id, price_number AS price,
           freight, payment_type, amount AS total_payment
    FROM joined_sales
    WHERE len(unreadable_columns) = 0
),
-- One row per id.
each_order AS (
    SELECT order_id, min(customer_id) AS customer_id, min(order_status) AS order_status,
           min(purchase_at) AS purchase_at,
           date_trunc('month', min(purchase_at))::DATE AS month_start
    FROM order_rows
    WHERE order_id IS NOT NULL
    GROUP BY order_id
),
each_account AS (
    SELECT customer_id, min(customer_unique_id) AS customer_unique_id,
           min(customer_zip_code_prefix) AS zip_code, min(customer_state) AS customer_state
    FROM raw_customers
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
),
each_product AS (
    SELECT product_id, min(product_category_name) AS product_category_name,
           min(weight_g) FILTER (isfinite(weight_g)) AS listed_weight_g,
           min(weight_g) FILTER (isfinite(weight_g) AND weight_g > 0) AS weight_g
    FROM product_rows
    GROUP BY product_id
),
each_zip AS (
    SELECT zip_code, count(*) AS points, median(latitude) AS latitude,
           median(longitude) AS longitude
    FROM location_rows
    WHERE zip_code IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
    GROUP BY zip_code
),
each_rating AS (SELECT DISTINCT * FROM scored_rows),
timed_sales AS (
    SELECT product_id, purchase_at, month_start
    FROM finite_sales JOIN each_order USING (order_id)
    WHERE purchase_at IS NOT NULL
),
stock_readings AS (
    SELECT * FROM stock_levels
    WHERE product_id IS NOT NULL AND stock_day IS NOT NULL AND units_on_hand IS NOT NULL
    QUALIFY entry_id = max(entry_id) OVER (PARTITION BY product_id, stock_day)
),
lead_times AS (
    SELECT product_id, min(lead_time_days) AS lead_time_days
    FROM product_suppliers
    WHERE lead_time_days > 0
    GROUP BY product_id
),
basket_members AS (
    SELECT DISTINCT order_id, product_id
    FROM raw_items
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
),
zip_distances AS (
    SELECT a.zip_code, b.zip_code AS other_zip,
           2 * 6371 * asin(sqrt(least(1,
               sin(radians(b.latitude - a.latitude) / 2) ** 2
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
                 * sin(radians(b.longitude - a.longitude) / 2) ** 2))) AS km
    FROM each_zip a JOIN each_zip b ON b.latitude BETWEEN a.latitude - 1 AND a.latitude + 1
),
-- The raw tables after their change feeds.
last_product_changes AS (
    SELECT * FROM product_changes
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY seq DESC, delivery_id DESC) = 1
),
current_products AS (
    SELECT * FROM raw_products ANTI JOIN product_changes USING (product_id)
    UNION ALL
    SELECT product_id, product_category_name, product_weight_g
    FROM last_product_changes
    WHERE op <> 'DELETE'
),
current_items AS (
    SELECT * FROM raw_items ANTI JOIN item_changes USING (order_id, order_item_id)
    UNION ALL
    SELECT order_id, order_item_id, product_id, seller_id, price, freight_value, shipping_limit_date
    FROM item_changes
    QUALIFY op <> 'DELETE' AND 1 = row_number() OVER (
        PARTITION BY order_id, order_item_id ORDER BY seq DESC, delivery_id DESC)
),
-- Velocities, before and after the change feeds. Scaling before dividing keeps halves exact.
gold_velocities AS (
    SELECT *, round(total_sales * 1e6 / weight_g) / 1e6 AS sales_velocity
    FROM product_rows JOIN sales_counts USING (product_id)
    WHERE weight_g > 0 AND NOT isnan(weight_g)
),
current_statuses AS (
    SELECT product_id, TRY_CAST(trim(product_weight_g) AS DOUBLE) AS weight_g, total_sales,
           round(total_sales * 1e6 / weight_g) / 1e6 AS sales_velocity,
           CASE WHEN sales_velocity > 0.5 THEN 'URGENTE'
                WHEN sales_velocity > 0.2 THEN 'MONITORIZAR' ELSE 'ESTABLE' END AS reorder_status
    FROM current_products JOIN (
        SELECT product_id, count(*) AS total_sales
        FROM current_items
        WHERE order_id IS NOT NULL AND regexp_full_match(price, '$number')
        GROUP BY product_id
    ) USING (product_id)
    WHERE regexp_full_match(product_weight_g, '$number')
      AND weight_g > 0 AND NOT isnan(weight_g)
),
-- Every raw value on a row of its own, and the audited ones with whether they can be read.
raw_cells AS (
    SELECT 'raw_orders' AS table_name, *
    FROM raw_orders UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_items' AS table_name, *
    FROM raw_items UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_payments' AS table_name, *
    FROM raw_payments UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_products' AS table_name, *
    FROM raw_products UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_customers' AS table_name, *
    FROM raw_customers UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_reviews' AS table_name, *
    FROM raw_reviews UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_geolocation' AS table_name, *
    FROM raw_geolocation UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
audited_cells (table_name, column_name, raw_value, is_readable) AS (
    SELECT 'raw_items', 'price', price, price_number IS NOT NULL FROM item_rows
    UNION ALL
    SELECT 'raw_items', 'freight_value', freight_value, freight IS NOT NULL FROM item_rows
    UNION ALL
    SELECT 'raw_items', 'shipping_limit_date', shipping_limit_date, ship_by IS NOT NULL
    FROM item_rows
    UNION ALL
    SELECT 'raw_payments', 'payment_value', payment_value, amount IS NOT NULL FROM payment_rows
    UNION ALL
    SELECT 'raw_products', 'product_weight_g', product_weight_g, weight_g IS NOT NULL
    FROM product_rows
    UNION ALL
    SELECT 'raw_orders', 'order_purchase_timestamp', order_purchase_timestamp,
           purchase_at IS NOT NULL
    FROM order_rows
),
-- The foreign keys, and the distinct values that they may point to.
foreign_keys (child_table, child_column, parent_table, parent_column) AS (
    VALUES ('raw_items', 'order_id', 'raw_orders', 'order_id'),
           ('raw_payments', 'order_id', 'raw_orders', 'order_id'),
           ('raw_reviews', 'order_id', 'raw_orders', 'order_id'),
           ('raw_items', 'product_id', 'raw_products', 'product_id'),
           ('raw_orders', 'customer_id', 'raw_customers', 'customer_id'),
           ('raw_products', 'product_category_name', 'category_names', 'product_category_name'),
           ('raw_customers', 'customer_zip_code_prefix', 'raw_geolocation', 'zip_code')
),
parent_keys AS (
    SELECT table_name, column_name, cell FROM raw_cells
    UNION
    SELECT 'category_names', 'product_category_name', product_category_name FROM category_names
)
