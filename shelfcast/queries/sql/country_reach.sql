-- The countries that each product had reached by each of its days.
-- uses: daily_sales
SELECT
    stock_code,
    sale_date,
    count(*) FILTER (entered <= sale_date)::INTEGER AS countries_to_date,
    count(*) FILTER (entered = sale_date)::INTEGER AS new_countries,
    count(*) FILTER (entered > sale_date)::INTEGER AS future_countries
FROM (SELECT DISTINCT stock_code, sale_date FROM daily_sales)
JOIN (SELECT stock_code, country, min(sale_date) AS entered FROM daily_sales GROUP BY ALL)
    USING (stock_code)
GROUP BY ALL
