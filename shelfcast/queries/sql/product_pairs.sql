-- The pairs of products that share at least five baskets.
-- uses: staged_lines
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY stock_code) AS baskets
    FROM (
        SELECT DISTINCT invoice, stock_code
        FROM staged_lines
        WHERE is_stock_item AND NOT is_return AND quantity > 0
    )
)
SELECT
    a.stock_code AS stock_code_a,
    b.stock_code AS stock_code_b,
    count(*) AS pair_baskets,
    a.baskets AS baskets_a,
    b.baskets AS baskets_b,
    count(*) / a.baskets AS confidence_a_to_b,
    count(*) / b.baskets AS confidence_b_to_a,
    count(*) * (SELECT count(DISTINCT invoice) FROM members) / (a.baskets * b.baskets) AS lift
FROM members a JOIN members b ON a.invoice = b.invoice AND a.stock_code < b.stock_code
GROUP BY a.stock_code, b.stock_code, a.baskets, b.baskets
HAVING count(*) >= 5
