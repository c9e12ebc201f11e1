-- The three best-selling products by units in each product line.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY orderNumber, orderLineNumber
                                     ORDER BY landed_at DESC, source_file DESC,
                                              productCode DESC NULLS LAST, quantityOrdered DESC NULLS LAST, priceEach DESC NULLS LAST) AS rn
        FROM order_lines)
    WHERE rn = 1
), lines AS (
    SELECT *, CASE WHEN quantityOrdered IS NOT NULL AND priceEach IS NOT NULL AND NOT isnan(priceEach)
                   THEN quantityOrdered::DOUBLE * priceEach END AS revenue
    FROM cur
), per AS (
    SELECT p.productLine, p.productCode, p.productName, coalesce(sum(quantityOrdered), 0)::BIGINT AS units,
           coalesce(sum(revenue), 0)::DOUBLE AS revenue
    FROM lines JOIN products p ON p.productCode = lines.productCode
    GROUP BY p.productLine, p.productCode, p.productName
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY productLine ORDER BY units DESC, productCode) AS rank FROM per
)
SELECT productLine, rank::INTEGER AS rank, productCode, productName, units, revenue FROM ranked WHERE rank <= 3
