-- The baseline's label and predictors, split at one date. Needs at least two dates.
-- uses: features
WITH cutoff AS (
    SELECT list(sale_date ORDER BY sale_date)[1 + greatest(1, 4 * count(*) // 5)] AS first_test
    FROM (SELECT DISTINCT sale_date FROM features)
)
SELECT
    stock_code,
    sale_date,
    country,
    if(sale_date < (SELECT first_test FROM cutoff), 'train', 'test') AS split,
    (SELECT first_test FROM cutoff) AS cutoff_date,
    total_quantity::DOUBLE AS label,
    coalesce(COLUMNS(* EXCLUDE (stock_code, sale_date, country, total_quantity)), 0)::DOUBLE
FROM features
