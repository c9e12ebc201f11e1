-- Orders, lines, units and revenue per calendar month of order date.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY orderNumber, orderLineNumber
                                     ORDER BY landed_at DESC, source_file DESC,
                                              orderDateId DESC NULLS LAST, quantityOrdered DESC NULLS LAST, priceEach DESC NULLS LAST) AS rn
        FROM order_lines)
    WHERE rn = 1
), lines AS (
    SELECT *, CASE WHEN quantityOrdered IS NOT NULL AND priceEach IS NOT NULL AND NOT isnan(priceEach)
                   THEN quantityOrdered::DOUBLE * priceEach END AS revenue
    FROM cur
)
SELECT c.year, c.month, count(DISTINCT orderNumber) AS n_orders, count(*) AS n_lines,
       coalesce(sum(quantityOrdered), 0)::BIGINT AS units, coalesce(sum(revenue), 0)::DOUBLE AS revenue
FROM lines JOIN calendar_days c ON c.dateId = lines.orderDateId
GROUP BY c.year, c.month
