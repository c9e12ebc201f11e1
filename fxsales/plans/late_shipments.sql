-- Current lines shipped after their required date.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY orderNumber, orderLineNumber
                                     ORDER BY landed_at DESC, source_file DESC,
                                              customerNumber DESC NULLS LAST, employeeNumber DESC NULLS LAST, requiredDateId DESC NULLS LAST, shippedDateId DESC NULLS LAST) AS rn
        FROM order_lines)
    WHERE rn = 1
), lines AS (
    SELECT *, CASE WHEN quantityOrdered IS NOT NULL AND priceEach IS NOT NULL AND NOT isnan(priceEach)
                   THEN quantityOrdered::DOUBLE * priceEach END AS revenue
    FROM cur
)
SELECT orderNumber, orderLineNumber, customerNumber, employeeNumber, requiredDateId, shippedDateId,
       shippedDateId - requiredDateId AS days_late
FROM lines WHERE shippedDateId IS NOT NULL AND shippedDateId > requiredDateId
