-- Customers, lines and revenue per sales office of the line's sales rep.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY orderNumber, orderLineNumber
                                     ORDER BY landed_at DESC, source_file DESC,
                                              customerNumber DESC NULLS LAST, employeeNumber DESC NULLS LAST, quantityOrdered DESC NULLS LAST, priceEach DESC NULLS LAST) AS rn
        FROM order_lines)
    WHERE rn = 1
), lines AS (
    SELECT *, CASE WHEN quantityOrdered IS NOT NULL AND priceEach IS NOT NULL AND NOT isnan(priceEach)
                   THEN quantityOrdered::DOUBLE * priceEach END AS revenue
    FROM cur
), agg AS (
    SELECT e.officeCode, count(DISTINCT customerNumber) AS n_customers, count(*) AS n_lines,
           coalesce(sum(revenue), 0)::DOUBLE AS revenue
    FROM lines LEFT JOIN employees e ON e.employeeNumber = lines.employeeNumber
    GROUP BY e.officeCode
)
SELECT agg.officeCode, o.city, o.country, o.territory, n_customers, n_lines, revenue
FROM agg LEFT JOIN offices o ON o.officeCode = agg.officeCode
