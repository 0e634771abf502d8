-- Sales and returns per product over the four-week windows that start every Monday.
-- uses: staged_lines
SELECT
    stock_code,
    date_trunc('week', invoice_date)::DATE - days_back AS window_start,
    sum(if(is_return, 0, quantity))::BIGINT AS sold_quantity,
    sum(if(is_return, abs(quantity::BIGINT), 0))::BIGINT AS returned_quantity,
    count(*) AS line_count
FROM (SELECT *, unnest([0, 7, 14, 21]) AS days_back FROM staged_lines WHERE is_stock_item)
GROUP BY ALL
