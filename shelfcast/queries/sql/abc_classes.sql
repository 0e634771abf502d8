-- All products by net revenue, classed by the share earned ahead of them.
-- uses: daily_sales
WITH ranked AS (
    SELECT
        *,
        row_number() OVER by_revenue AS revenue_rank,
        sum(greatest(net_revenue, 0)) OVER by_revenue AS so_far,
        sum(greatest(net_revenue, 0)) OVER () AS total
    FROM (
        SELECT stock_code, sum(total_revenue - return_revenue)::DECIMAL(22, 2) AS net_revenue
        FROM daily_sales
        GROUP BY stock_code
    )
    WINDOW by_revenue AS (ORDER BY net_revenue DESC, stock_code)
)
SELECT
    stock_code,
    net_revenue,
    revenue_rank,
    CASE WHEN net_revenue > 0 THEN so_far / total END AS cumulative_share,
    CASE
        WHEN net_revenue > 0 AND 100 * (so_far - net_revenue) < 80 * total THEN 'A'
        WHEN net_revenue > 0 AND 100 * (so_far - net_revenue) < 95 * total THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
