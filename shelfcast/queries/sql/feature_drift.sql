-- Each model column's means and Kolmogorov-Smirnov distance between training and test rows.
-- uses: model_values
WITH gaps AS (
    SELECT
        *,
        count(*) FILTER (split = 'train') OVER up_to / count(*) FILTER (split = 'train') OVER whole
        - count(*) FILTER (split = 'test') OVER up_to / count(*) FILTER (split = 'test') OVER whole
            AS gap
    FROM model_values
    WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY value)
)
SELECT
    feature,
    avg(value) FILTER (split = 'train') AS train_mean,
    avg(value) FILTER (split = 'test') AS test_mean,
    max(abs(gap)) AS ks_distance
FROM gaps
GROUP BY feature
