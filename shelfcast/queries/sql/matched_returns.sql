-- Each returned line with its customer's latest earlier purchase of the product.
-- uses: staged_lines
SELECT
    back.invoice, back.stock_code, back.customer_id, back.invoice_date, back.quantity,
    sale.invoice AS sale_invoice,
    sale.invoice_date AS sold_at,
    sale.price AS sale_price,
    (back.invoice_date::DATE - sale.invoice_date::DATE)::INTEGER AS days_to_return
FROM (
    SELECT *, row_number() OVER () AS return_no FROM staged_lines WHERE is_stock_item AND is_return
) AS back
LEFT JOIN (SELECT * FROM staged_lines WHERE NOT is_return AND quantity > 0) AS sale
    ON sale.stock_code = back.stock_code AND sale.customer_id = back.customer_id
    AND sale.invoice_date <= back.invoice_date
QUALIFY row_number() OVER (
    PARTITION BY return_no ORDER BY sale.invoice_date DESC, sale.invoice DESC, sale.price DESC
) = 1
