-- The feature rows that the increments add or restate.
-- uses: features, features_by_state
WITH early AS (SELECT * EXCLUDE (state) FROM features_by_state WHERE state = 'early')
SELECT
    f.*,
    if(e.stock_code IS NULL, 'inserted', 'updated') AS action,
    [
        name FOR name IN [
            if(f.total_quantity <> e.total_quantity, 'total_quantity', NULL),
            if(f.total_revenue <> e.total_revenue, 'total_revenue', NULL),
            if(f.return_quantity <> e.return_quantity, 'return_quantity', NULL),
            if(f.transaction_count <> e.transaction_count, 'transaction_count', NULL),
            if(f.avg_unit_price IS DISTINCT FROM e.avg_unit_price, 'avg_unit_price', NULL),
            if(f.rolling_7d_quantity <> e.rolling_7d_quantity, 'rolling_7d_quantity', NULL),
            if(f.rolling_7d_revenue <> e.rolling_7d_revenue, 'rolling_7d_revenue', NULL),
            if(f.days_since_first_seen <> e.days_since_first_seen, 'days_since_first_seen', NULL),
            if(f.distinct_countries <> e.distinct_countries, 'distinct_countries', NULL)
        ]
        IF name IS NOT NULL AND e.stock_code IS NOT NULL
    ] AS changed_columns
FROM features f LEFT JOIN early e USING (stock_code, sale_date, country)
WHERE f IS DISTINCT FROM e
