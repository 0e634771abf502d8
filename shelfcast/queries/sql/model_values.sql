-- The design matrix with one row per value, and each column's place in the order of the model.
-- uses: design_matrix
SELECT
    stock_code, sale_date, country, split,
    unnest(range(9)) AS place,
    unnest([
        'total_quantity', 'total_revenue', 'return_quantity', 'transaction_count', 'avg_unit_price',
        'rolling_7d_quantity', 'rolling_7d_revenue', 'days_since_first_seen', 'distinct_countries'
    ]) AS feature,
    unnest([
        label, total_revenue, return_quantity, transaction_count, avg_unit_price,
        rolling_7d_quantity, rolling_7d_revenue, days_since_first_seen, distinct_countries
    ]) AS value
FROM design_matrix
