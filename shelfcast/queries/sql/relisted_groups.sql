-- The stock codes that chains of like spellings and shared descriptions connect.
-- uses: staged_lines, products
WITH RECURSIVE clues AS (
    SELECT stock_code, 'code ' || upper(trim(stock_code, ' ')) AS clue FROM products
    UNION
    SELECT stock_code, 'name ' || description
    FROM staged_lines
    WHERE is_stock_item AND price > 0 AND trim(description, ' ') <> ''
), links AS (
    SELECT DISTINCT a.stock_code AS here, b.stock_code AS there FROM clues a JOIN clues b USING (clue)
), reached AS (
    SELECT stock_code, stock_code AS member FROM products
    UNION
    SELECT stock_code, there FROM reached JOIN links ON member = here
)
SELECT reached.stock_code, min(member) AS group_code, count(*) AS group_size,
    min(first_seen) AS group_first_seen
FROM reached JOIN products ON member = products.stock_code
GROUP BY 1
