-- Revenue over every grouping set of order year, product line and customer country.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY orderNumber, orderLineNumber
                                     ORDER BY landed_at DESC, source_file DESC,
                                              productCode DESC NULLS LAST, customerNumber DESC NULLS LAST, orderDateId DESC NULLS LAST, quantityOrdered DESC NULLS LAST, priceEach DESC NULLS LAST) AS rn
        FROM order_lines)
    WHERE rn = 1
), lines AS (
    SELECT *, CASE WHEN quantityOrdered IS NOT NULL AND priceEach IS NOT NULL AND NOT isnan(priceEach)
                   THEN quantityOrdered::DOUBLE * priceEach END AS revenue
    FROM cur
)
SELECT c.year, p.productLine, a.country,
       (GROUPING(c.year) * 4 + GROUPING(p.productLine) * 2 + GROUPING(a.country))::INTEGER AS level,
       count(*) AS n_lines, coalesce(sum(revenue), 0)::DOUBLE AS revenue
FROM lines LEFT JOIN calendar_days c ON c.dateId = lines.orderDateId
LEFT JOIN products p ON p.productCode = lines.productCode
LEFT JOIN customer_accounts a ON a.customerNumber = lines.customerNumber
GROUP BY CUBE (c.year, p.productLine, a.country)
