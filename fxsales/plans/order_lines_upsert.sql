-- The current version of every order line: latest landed_at, then greatest source_file.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY orderNumber, orderLineNumber
                                     ORDER BY landed_at DESC, source_file DESC,
                                              productCode DESC NULLS LAST, customerNumber DESC NULLS LAST, employeeNumber DESC NULLS LAST, officeCode DESC NULLS LAST, orderDateId DESC NULLS LAST, requiredDateId DESC NULLS LAST, shippedDateId DESC NULLS LAST, quantityOrdered DESC NULLS LAST, priceEach DESC NULLS LAST, status DESC NULLS LAST) AS rn
        FROM order_lines)
    WHERE rn = 1
), lines AS (
    SELECT *, CASE WHEN quantityOrdered IS NOT NULL AND priceEach IS NOT NULL AND NOT isnan(priceEach)
                   THEN quantityOrdered::DOUBLE * priceEach END AS revenue
    FROM cur
)
SELECT * EXCLUDE (revenue) FROM lines
