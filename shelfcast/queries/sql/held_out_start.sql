-- The first held-out date: four fifths into the distinct sale dates, or the only one.
-- uses: daily_sales
SELECT coalesce(
    list(sale_date ORDER BY sale_date)[1 + greatest(1, 4 * count(*) // 5)], min(sale_date)
) AS first_test
FROM (SELECT DISTINCT sale_date FROM daily_sales)
