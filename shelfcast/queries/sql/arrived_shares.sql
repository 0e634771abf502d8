-- Each week's expected share of lines that have arrived, from a full chain-ladder triangle.
-- uses: earliest_copies
WITH arrivals AS (
    SELECT
        trim(country, ' ') AS place,
        date_trunc('week', invoice_date)::DATE AS week_start,
        greatest((SELECT max(loaded_at)::DATE FROM raw_invoice_lines) - week_start, 0) // 7 AS age,
        greatest(loaded_at::DATE - week_start, 0) // 7 AS delay
    FROM earliest_copies
    WHERE COLUMNS(* EXCLUDE (description, customer_id)) IS NOT NULL
), cells AS (
    SELECT *, count(*) AS lines FROM arrivals GROUP BY ALL
), factors AS (
    SELECT
        place,
        step,
        sum(if(delay < step, lines, 0)) / sum(if(delay <= step, lines, 0)) AS factor
    FROM (SELECT DISTINCT place, delay AS step FROM cells) JOIN cells USING (place)
    WHERE age >= step
    GROUP BY place, step
), weeks AS (
    SELECT place, week_start, age, sum(lines) AS lines FROM cells GROUP BY ALL
)
SELECT
    place AS country,
    week_start,
    age::INTEGER AS age_weeks,
    lines::BIGINT AS known_lines,
    product(if(step > age, factor, 1)) AS completeness,
    lines / nullif(completeness, 0) AS expected_lines
FROM weeks JOIN factors USING (place)
GROUP BY place, week_start, age, lines
