-- The daily sales fact before and after the increments.
-- uses: stock_lines_by_state
SELECT
    state,
    stock_code,
    invoice_date::DATE AS sale_date,
    country,
    sum(if(is_return, 0, quantity))::INTEGER AS total_quantity,
    round(sum(if(is_return, 0, amount)), 2)::DECIMAL(12, 2) AS total_revenue,
    count(DISTINCT if(is_return, NULL, invoice))::INTEGER AS transaction_count,
    sum(if(is_return, abs(quantity::BIGINT), 0))::INTEGER AS return_quantity,
    round(sum(if(is_return, abs(amount), 0)), 2)::DECIMAL(12, 2) AS return_revenue,
    count(DISTINCT if(is_return, invoice, NULL))::INTEGER AS return_count
FROM (SELECT *, quantity * price::DECIMAL(24, 4) AS amount FROM stock_lines_by_state)
GROUP BY ALL
