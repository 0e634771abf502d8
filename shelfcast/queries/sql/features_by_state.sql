-- The feature table before and after the increments.
-- DuckDB divides decimals as doubles, so quotients are rounded in whole numbers.
-- uses: daily_sales_by_state, products_by_state
SELECT
    state, stock_code, sale_date, country,
    total_quantity, total_revenue, return_quantity, transaction_count,
    (
        sign(cents) * sign(total_quantity) * 0.0001
        * ((200 * abs(cents) + abs(total_quantity)) // nullif(2 * abs(total_quantity::BIGINT), 0))
    )::DECIMAL(12, 4) AS avg_unit_price,
    (sign(frame_units) * ((200 * abs(frame_units) + frame_rows) // (2 * frame_rows)) * 0.01)
        ::DECIMAL(12, 2) AS rolling_7d_quantity,
    (sign(frame_cents) * ((2 * abs(frame_cents) + frame_rows) // (2 * frame_rows)) * 0.01)
        ::DECIMAL(12, 2) AS rolling_7d_revenue,
    date_diff('day', first_seen, sale_date)::INTEGER AS days_since_first_seen,
    distinct_countries
FROM (
    SELECT
        *,
        (total_revenue * 100)::BIGINT AS cents,
        count(*) OVER frame AS frame_rows,
        (sum(total_quantity) OVER frame)::BIGINT AS frame_units,
        (sum(total_revenue * 100) OVER frame)::BIGINT AS frame_cents
    FROM daily_sales_by_state
    WINDOW frame AS (
        PARTITION BY state, stock_code, country
        ORDER BY sale_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW
    )
)
JOIN products_by_state USING (state, stock_code)
