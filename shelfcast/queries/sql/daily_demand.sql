-- One gapless daily series per product.
-- uses: daily_sales, products
WITH calendar AS (
    SELECT stock_code,
        unnest(generate_series(first_seen, (SELECT max(last_seen) FROM products), INTERVAL 1 DAY))
            ::DATE AS sale_date
    FROM products
), days AS (
    SELECT
        stock_code,
        sale_date,
        coalesce(sum(total_quantity), 0)::BIGINT AS quantity,
        coalesce(sum(total_revenue), 0)::DECIMAL(22, 2) AS revenue,
        coalesce(sum(return_quantity), 0)::BIGINT AS return_quantity,
        count(country) = 0 AS is_filled
    FROM calendar LEFT JOIN daily_sales USING (stock_code, sale_date)
    GROUP BY stock_code, sale_date
)
SELECT
    * EXCLUDE (is_filled),
    last_value(CASE WHEN quantity > 0 AND revenue > 0 THEN revenue / quantity END IGNORE NULLS)
        OVER (PARTITION BY stock_code ORDER BY sale_date) AS unit_price,
    is_filled
FROM days
