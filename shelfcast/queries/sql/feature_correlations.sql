-- Pearson's and Spearman's correlation of every two model columns, on the training rows.
-- uses: model_values
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY feature ORDER BY value)
        + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS mean_rank
    FROM model_values
    WHERE split = 'train'
)
SELECT
    a.feature AS feature_a,
    b.feature AS feature_b,
    count(*) AS row_count,
    covar_pop(a.value, b.value) / nullif(stddev_pop(a.value) * stddev_pop(b.value), 0) AS pearson,
    covar_pop(a.mean_rank, b.mean_rank)
        / nullif(stddev_pop(a.mean_rank) * stddev_pop(b.mean_rank), 0) AS spearman
FROM ranked a JOIN ranked b USING (stock_code, sale_date, country)
WHERE a.place < b.place
GROUP BY 1, 2
