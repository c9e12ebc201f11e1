-- One row per order from the current version of its lines.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY orderNumber, orderLineNumber
                                     ORDER BY landed_at DESC, source_file DESC,
                                              customerNumber DESC NULLS LAST, orderDateId DESC NULLS LAST, quantityOrdered DESC NULLS LAST, priceEach DESC NULLS LAST) AS rn
        FROM order_lines)
    WHERE rn = 1
), lines AS (
    SELECT *, CASE WHEN quantityOrdered IS NOT NULL AND priceEach IS NOT NULL AND NOT isnan(priceEach)
                   THEN quantityOrdered::DOUBLE * priceEach END AS revenue
    FROM cur
)
SELECT orderNumber, min(customerNumber) AS customerNumber, min(orderDateId) AS orderDateId,
       count(*) AS n_lines, coalesce(sum(quantityOrdered), 0)::BIGINT AS units,
       coalesce(sum(revenue), 0)::DOUBLE AS revenue
FROM lines GROUP BY orderNumber
