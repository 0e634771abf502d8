-- Units and money in staging and in the fact, per month and country.
-- uses: staged_lines, daily_sales
WITH lines AS (
    SELECT
        date_trunc('month', invoice_date)::DATE AS sale_month,
        country,
        sum(amount)::DECIMAL(28, 4) AS staged_amount,
        sum(if(is_stock_item, 0, amount))::DECIMAL(28, 4) AS fee_amount,
        sum(if(is_stock_item AND is_return, amount, 0))::DECIMAL(28, 4) AS return_amount,
        sum(if(is_stock_item AND NOT is_return, amount, 0))::DECIMAL(28, 4) AS sales_amount,
        sum(if(is_stock_item AND NOT is_return, quantity, 0))::BIGINT AS sales_quantity
    FROM (SELECT *, quantity * price::DECIMAL(24, 4) AS amount FROM staged_lines)
    GROUP BY ALL
), days AS (
    SELECT date_trunc('month', sale_date)::DATE AS sale_month, country,
        sum(total_quantity) AS units, sum(total_revenue) AS revenue
    FROM daily_sales
    GROUP BY ALL
)
SELECT
    lines.*,
    coalesce(units, 0)::BIGINT AS fact_quantity,
    coalesce(revenue, 0)::DECIMAL(22, 2) AS fact_revenue,
    (fact_revenue - sales_amount)::DECIMAL(28, 4) AS rounding_gap
FROM lines LEFT JOIN days USING (sale_month, country)
