-- Size and span of the feature rows, overall and per country, with warnings where they are short.
-- uses: features
WITH profile AS (
    SELECT
        country,
        count(*) AS row_count,
        min(sale_date) AS date_range_start,
        max(sale_date) AS date_range_end,
        count(DISTINCT sale_date) AS distinct_dates,
        count(DISTINCT stock_code) AS distinct_products,
        count(DISTINCT country) AS distinct_countries
    FROM features
    GROUP BY ROLLUP (country)
)
SELECT
    *,
    if(distinct_dates = 1, 'random', 'time-based') AS split_method,
    CASE WHEN distinct_dates < 7 THEN
        [
            'Warning: only ' || distinct_dates || ' distinct sale date(s). '
            || 'Results are not meaningful due to limited temporal data.'
        ]
        || if(distinct_dates = 1, ['Single sale date: used random split instead of time-based.'], [])
    END AS warning
FROM profile
