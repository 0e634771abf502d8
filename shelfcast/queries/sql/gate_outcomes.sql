-- Whether the features are published under each blocking policy.
-- uses: contract_results, daily_sales
WITH judged AS (
    SELECT 'strict' AS policy, true AS blocks, * FROM contract_results
    UNION ALL
    SELECT 'structural', check_no IN (1, 2, 5, 6, 7, 10, 11), * FROM contract_results
)
SELECT
    policy,
    coalesce(list(check_no ORDER BY check_no) FILTER (NOT passed AND blocks), [])
        AS blocking_failures,
    coalesce(list(check_no ORDER BY check_no) FILTER (NOT passed AND NOT blocks), []) AS warnings,
    bool_and(passed OR NOT blocks) AS published,
    if(bool_and(passed OR NOT blocks), (SELECT count(*) FROM daily_sales), 0) AS feature_rows
FROM judged
GROUP BY policy
