-- Discount of actual unit prices from list price per product line and year.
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
), priced AS (
    SELECT lines.*, p.productLine, p.MSRP, c.year, 1 - priceEach / p.MSRP AS discount
    FROM lines JOIN products p ON p.productCode = lines.productCode
    JOIN calendar_days c ON c.dateId = lines.orderDateId
    WHERE priceEach IS NOT NULL AND NOT isnan(priceEach) AND p.MSRP <> 0
)
SELECT productLine, year, count(*) AS n_lines, avg(discount) AS avg_discount, min(discount) AS min_discount,
       max(discount) AS max_discount,
       CASE WHEN sum(CASE WHEN quantityOrdered IS NOT NULL THEN quantityOrdered * MSRP END) <> 0
            THEN 1 - sum(CASE WHEN quantityOrdered IS NOT NULL THEN quantityOrdered * priceEach END)
                   / sum(CASE WHEN quantityOrdered IS NOT NULL THEN quantityOrdered * MSRP END) END
            AS weighted_discount
FROM priced GROUP BY productLine, year
