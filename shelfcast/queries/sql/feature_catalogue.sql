-- The current registry entries with statistics of their columns.
-- uses: features
WITH numbers AS (SELECT COLUMNS(* EXCLUDE (stock_code, sale_date, country))::DOUBLE FROM features),
statistics AS (
    SELECT
        name,
        count(value) AS value_count,
        count(*) - count(value) AS null_count,
        min(value) AS min_value,
        max(value) AS max_value,
        avg(value) AS mean_value,
        stddev_pop(value) AS stddev_value
    FROM numbers UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    GROUP BY name
)
SELECT entry_id, name, description, source_table, leakage_risk,
    value_count IS NOT NULL AS is_feature, statistics.* EXCLUDE (name)
FROM registry_entries LEFT JOIN statistics USING (name)
WHERE revision = (SELECT max(revision) FROM registry_entries)
