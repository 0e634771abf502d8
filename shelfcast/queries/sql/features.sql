-- The fact rows with unit price, rolling means, product age and reach.
-- uses: features_by_state
SELECT * EXCLUDE (state) FROM features_by_state WHERE state = 'final'
