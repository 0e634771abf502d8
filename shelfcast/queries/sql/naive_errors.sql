-- Errors of three naive forecasts on the test rows, per country and overall.
-- uses: leak_free_features, design_matrix
WITH errors AS (
    SELECT
        country,
        label,
        unnest(['last_quantity', 'mean_prev_7', 'train_mean']) AS method,
        unnest([
            coalesce(last_quantity, 0),
            coalesce(mean_prev_7, 0),
            (SELECT avg(label) FROM design_matrix WHERE split = 'train')
        ]) - label AS miss
    FROM leak_free_features JOIN design_matrix USING (stock_code, sale_date, country)
    WHERE split = 'test'
)
SELECT
    method,
    country,
    count(*) AS n_test,
    avg(miss) AS bias,
    avg(abs(miss)) AS mae,
    sqrt(avg(miss * miss)) AS rmse,
    CASE WHEN min(label) < max(label) THEN 1 - avg(miss * miss) / var_pop(label) END AS r2
FROM errors
GROUP BY method, ROLLUP (country)
