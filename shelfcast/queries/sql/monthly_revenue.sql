-- Monthly net revenue per country and overall, with growth on the month and the year before.
-- uses: daily_sales
WITH months AS (
    SELECT
        sale_month,
        country,
        sum(total_revenue)::DECIMAL(22, 2) AS revenue,
        sum(days.return_revenue)::DECIMAL(22, 2) AS return_revenue,
        sum(total_revenue - days.return_revenue)::DECIMAL(22, 2) AS net_revenue,
        count(DISTINCT stock_code) FILTER (total_quantity > 0) AS active_products
    FROM (SELECT *, date_trunc('month', sale_date)::DATE AS sale_month FROM daily_sales) AS days
    GROUP BY sale_month, ROLLUP (country)
)
SELECT
    this.*,
    this.net_revenue / last_month.net_revenue - 1 AS month_growth,
    this.net_revenue / last_year.net_revenue - 1 AS year_growth
FROM months this
LEFT JOIN months last_month
    ON last_month.country IS NOT DISTINCT FROM this.country
    AND last_month.sale_month = this.sale_month - INTERVAL 1 MONTH
    AND last_month.net_revenue > 0
LEFT JOIN months last_year
    ON last_year.country IS NOT DISTINCT FROM this.country
    AND last_year.sale_month = this.sale_month - INTERVAL 12 MONTH
    AND last_year.net_revenue > 0
