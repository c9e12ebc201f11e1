-- Each product line's revenue against the same line's revenue in the year before.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY orderNumber, orderLineNumber
                                     ORDER BY landed_at DESC, source_file DESC,
                                              productCode DESC NULLS LAST, orderDateId DESC NULLS LAST, quantityOrdered DESC NULLS LAST, priceEach DESC NULLS LAST) AS rn
        FROM order_lines)
    WHERE rn = 1
), lines AS (
    SELECT *, CASE WHEN quantityOrdered IS NOT NULL AND priceEach IS NOT NULL AND NOT isnan(priceEach)
                   THEN quantityOrdered::DOUBLE * priceEach END AS revenue
    FROM cur
), agg AS (
    SELECT p.productLine, c.year, coalesce(sum(revenue), 0)::DOUBLE AS revenue
    FROM lines LEFT JOIN products p ON p.productCode = lines.productCode
    JOIN calendar_days c ON c.dateId = lines.orderDateId
    GROUP BY p.productLine, c.year
)
SELECT a.productLine, a.year, a.revenue, b.revenue AS prev_revenue,
       CASE WHEN b.revenue IS NOT NULL AND b.revenue <> 0 THEN a.revenue / b.revenue - 1 END AS growth
FROM agg a LEFT JOIN agg b ON a.productLine IS NOT DISTINCT FROM b.productLine AND b.year = a.year - 1
