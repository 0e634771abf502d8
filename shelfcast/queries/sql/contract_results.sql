-- The eleven contracts on the current layers.
-- uses: contract_results_by_dataset
SELECT * EXCLUDE (dataset) FROM contract_results_by_dataset WHERE dataset = 'current'
