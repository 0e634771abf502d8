-- The eleven contracts on the archived layers.
-- uses: contract_results_by_dataset
SELECT * EXCLUDE (dataset) FROM contract_results_by_dataset WHERE dataset = 'archive'
