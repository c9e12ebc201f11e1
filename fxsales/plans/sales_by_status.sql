-- Lines, orders and revenue per normalised status (white space collapsed, lower case).
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY orderNumber, orderLineNumber
                                     ORDER BY landed_at DESC, source_file DESC,
                                              quantityOrdered DESC NULLS LAST, priceEach DESC NULLS LAST, status DESC NULLS LAST) AS rn
        FROM order_lines)
    WHERE rn = 1
), lines AS (
    SELECT *, CASE WHEN quantityOrdered IS NOT NULL AND priceEach IS NOT NULL AND NOT isnan(priceEach)
                   THEN quantityOrdered::DOUBLE * priceEach END AS revenue
    FROM cur
), normed AS (
    SELECT *, lower(trim(regexp_replace(status, '[\s\p{Z}]+', ' ', 'g'))) AS s FROM lines
)
SELECT CASE WHEN s = 'canceled' THEN 'cancelled' ELSE s END AS status_norm, count(*) AS n_lines,
       count(DISTINCT orderNumber) AS n_orders, coalesce(sum(revenue), 0)::DOUBLE AS revenue
FROM normed GROUP BY 1
