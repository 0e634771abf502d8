-- One row per product: latest description, first and last day, and country reach.
-- uses: products_by_state
SELECT * EXCLUDE (state) FROM products_by_state WHERE state = 'final'
