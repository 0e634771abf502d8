-- Per product, the least-squares line of log quantity on log unit price.
-- uses: features
SELECT
    stock_code,
    count(*) AS observations,
    min(avg_unit_price) AS min_price,
    max(avg_unit_price) AS max_price,
    if(min(y) = max(y), 0, covar_pop(x, y) / var_pop(x)) AS elasticity,
    avg(y) - elasticity * avg(x) AS intercept,
    if(min(y) = max(y), NULL, covar_pop(x, y) ** 2 / (var_pop(x) * var_pop(y))) AS r2
FROM (
    SELECT *, ln(avg_unit_price) AS x, ln(total_quantity) AS y
    FROM features
    WHERE total_quantity > 0 AND avg_unit_price > 0
)
GROUP BY stock_code
HAVING count(*) >= 30 AND count(DISTINCT avg_unit_price) > 1
