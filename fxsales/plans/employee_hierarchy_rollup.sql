-- Revenue rolled up the reporting tree: depth, organisation size, direct and organisation revenue.
WITH RECURSIVE edges AS (
    SELECT e.employeeNumber, e.reportsTo AS ancestor FROM employees e
    WHERE e.reportsTo IN (SELECT employeeNumber FROM employees)
), pairs(employeeNumber, ancestor) AS (
    SELECT employeeNumber, ancestor FROM edges
    UNION ALL
    SELECT p.employeeNumber, e.ancestor FROM pairs p JOIN edges e ON e.employeeNumber = p.ancestor
), cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY orderNumber, orderLineNumber
                                     ORDER BY landed_at DESC, source_file DESC,
                                              employeeNumber DESC NULLS LAST, quantityOrdered DESC NULLS LAST, priceEach DESC NULLS LAST) AS rn
        FROM order_lines)
    WHERE rn = 1
), direct AS (
    SELECT employeeNumber, sum(CASE WHEN quantityOrdered IS NOT NULL AND priceEach IS NOT NULL
                                    AND NOT isnan(priceEach) THEN quantityOrdered::DOUBLE * priceEach END) AS revenue
    FROM cur GROUP BY employeeNumber
)
SELECT e.employeeNumber,
       (SELECT count(*) FROM pairs p WHERE p.employeeNumber = e.employeeNumber)::INTEGER AS depth,
       1 + (SELECT count(*) FROM pairs p WHERE p.ancestor = e.employeeNumber) AS org_size,
       coalesce(d.revenue, 0)::DOUBLE AS direct_revenue,
       coalesce(d.revenue, 0) + coalesce((SELECT sum(dd.revenue) FROM pairs p JOIN direct dd ON dd.employeeNumber = p.employeeNumber
                                          WHERE p.ancestor = e.employeeNumber), 0) AS org_revenue
FROM employees e LEFT JOIN direct d ON d.employeeNumber = e.employeeNumber
