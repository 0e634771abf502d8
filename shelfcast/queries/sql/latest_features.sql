-- The newest feature row of every product and country.
-- uses: features
SELECT * FROM features QUALIFY sale_date = max(sale_date) OVER (PARTITION BY stock_code, country)
