-- Per revision, the entries that name no column of the feature table.
WITH marked AS (
    SELECT *, name IS NULL OR name NOT IN (
        'stock_code', 'sale_date', 'country', 'total_quantity', 'total_revenue', 'return_quantity',
        'transaction_count', 'avg_unit_price', 'rolling_7d_quantity', 'rolling_7d_revenue',
        'days_since_first_seen', 'distinct_countries'
    ) AS missing
    FROM registry_entries
)
SELECT
    revision,
    count(*) AS registry_features,
    12 AS table_columns,
    count(*) FILTER (missing) AS missing_count,
    coalesce(list(name ORDER BY entry_id) FILTER (missing AND name IS NOT NULL), []) AS missing_names,
    NOT bool_or(missing) AS passed
FROM marked
GROUP BY revision
