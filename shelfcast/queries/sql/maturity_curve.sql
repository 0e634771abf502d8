-- Demand by product age in periods of 28 days, per quarterly cohort.
-- uses: features, products
WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort) AS cohort_products
    FROM (SELECT stock_code, date_trunc('quarter', first_seen)::DATE AS cohort FROM products)
)
SELECT
    cohort,
    days_since_first_seen // 28 AS age_period,
    cohort_products,
    count(DISTINCT stock_code) FILTER (total_quantity > 0) AS active_products,
    sum(total_quantity)::BIGINT AS quantity,
    sum(total_revenue)::DECIMAL(22, 2) AS revenue,
    sum(total_quantity) / cohort_products AS quantity_per_product
FROM features JOIN cohorts USING (stock_code)
GROUP BY 1, 2, 3
