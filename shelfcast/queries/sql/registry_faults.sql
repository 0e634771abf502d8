-- Missing fields, repeated names and unknown risks among the registry entries.
SELECT entry_id, 'missing_field' AS rule, field_name, revision
FROM registry_entries
UNPIVOT INCLUDE NULLS (
    content FOR field_name IN (name, description, source_table, grain, transform, leakage_risk)
)
WHERE content IS NULL
UNION ALL
SELECT entry_id, 'duplicate_name', 'name', revision
FROM registry_entries
QUALIFY count(name) OVER (PARTITION BY revision, name) > 1
UNION ALL
SELECT entry_id, 'unknown_risk', 'leakage_risk', revision
FROM registry_entries
WHERE leakage_risk NOT IN ('none', 'low', 'medium', 'high')
