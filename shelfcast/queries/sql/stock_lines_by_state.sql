-- The product lines known at each state: before the increments ('early') and after them ('final').
-- uses: staged_lines_by_batch
SELECT 'final' AS state, * FROM staged_lines_by_batch WHERE is_stock_item
UNION ALL
SELECT 'early', * FROM staged_lines_by_batch WHERE is_stock_item AND batch_no = 0
