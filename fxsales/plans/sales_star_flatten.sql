-- One wide row per current line with product, customer, rep, office and date attributes.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY orderNumber, orderLineNumber
                                     ORDER BY landed_at DESC, source_file DESC,
                                              productCode DESC NULLS LAST, customerNumber DESC NULLS LAST, employeeNumber DESC NULLS LAST, orderDateId DESC NULLS LAST, quantityOrdered DESC NULLS LAST, priceEach DESC NULLS LAST) AS rn
        FROM order_lines)
    WHERE rn = 1
), lines AS (
    SELECT *, CASE WHEN quantityOrdered IS NOT NULL AND priceEach IS NOT NULL AND NOT isnan(priceEach)
                   THEN quantityOrdered::DOUBLE * priceEach END AS revenue
    FROM cur
)
SELECT orderNumber, orderLineNumber, p.productName, p.productLine, a.customerName, a.country AS customerCountry,
       e.lastName AS repLastName, e.officeCode AS repOfficeCode, o.city AS officeCity, o.territory,
       c.fullDate AS orderDate, c.year, c.month, revenue
FROM lines LEFT JOIN products p ON p.productCode = lines.productCode
LEFT JOIN customer_accounts a ON a.customerNumber = lines.customerNumber
LEFT JOIN employees e ON e.employeeNumber = lines.employeeNumber
LEFT JOIN offices o ON o.officeCode = e.officeCode
LEFT JOIN calendar_days c ON c.dateId = lines.orderDateId
