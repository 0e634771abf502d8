-- Each product's returns against its sales.
-- uses: daily_sales, products
WITH totals AS (
    SELECT
        stock_code,
        description,
        sum(total_quantity)::BIGINT AS sold_quantity,
        sum(total_revenue)::DECIMAL(22, 2) AS sold_revenue,
        sum(return_quantity)::BIGINT AS returned_quantity,
        sum(return_revenue)::DECIMAL(22, 2) AS returned_revenue
    FROM products JOIN daily_sales USING (stock_code)
    GROUP BY ALL
)
SELECT
    *,
    CASE WHEN sold_quantity > 0 THEN returned_quantity / sold_quantity END AS quantity_rate,
    CASE WHEN sold_revenue > 0 THEN returned_revenue / sold_revenue END AS revenue_rate,
    (SELECT sum(returned_quantity) / sum(sold_quantity) FROM totals HAVING sum(sold_quantity) > 0)
        AS overall_rate
FROM totals
