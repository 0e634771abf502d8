-- The ten best-selling products per month and country, with their rank the month before.
-- uses: daily_sales, products
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY sale_month, country ORDER BY quantity DESC, stock_code)
        ::INTEGER AS sales_rank
    FROM (
        SELECT date_trunc('month', sale_date)::DATE AS sale_month, country, stock_code,
            sum(total_quantity)::BIGINT AS quantity
        FROM daily_sales
        GROUP BY ALL
    )
    WHERE quantity > 0
)
SELECT this.sale_month, this.country, this.sales_rank, this.stock_code, description, this.quantity,
    earlier.sales_rank AS previous_rank
FROM ranked this
JOIN products USING (stock_code)
LEFT JOIN ranked earlier
    ON earlier.stock_code = this.stock_code AND earlier.country = this.country
    AND earlier.sale_month = this.sale_month - INTERVAL 1 MONTH
WHERE this.sales_rank <= 10
