-- Units and revenue per product line and year, with the line's share of the year.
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
    SELECT p.productLine, c.year, count(*) AS n_lines, coalesce(sum(quantityOrdered), 0)::BIGINT AS units,
           coalesce(sum(revenue), 0)::DOUBLE AS revenue
    FROM lines LEFT JOIN products p ON p.productCode = lines.productCode
    JOIN calendar_days c ON c.dateId = lines.orderDateId
    GROUP BY p.productLine, c.year
)
SELECT *, CASE WHEN sum(revenue) OVER (PARTITION BY year) <> 0
               THEN revenue / sum(revenue) OVER (PARTITION BY year) END AS share
FROM agg
