-- Products bought together in at least five orders, with support, confidence and lift.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY orderNumber, orderLineNumber
                                     ORDER BY landed_at DESC, source_file DESC,
                                              productCode DESC NULLS LAST) AS rn
        FROM order_lines)
    WHERE rn = 1
), lines AS (
    SELECT *, CASE WHEN quantityOrdered IS NOT NULL AND priceEach IS NOT NULL AND NOT isnan(priceEach)
                   THEN quantityOrdered::DOUBLE * priceEach END AS revenue
    FROM cur
), baskets AS (
    SELECT DISTINCT orderNumber, productCode FROM lines
), n AS (
    SELECT count(DISTINCT orderNumber)::DOUBLE AS n FROM baskets
), items AS (
    SELECT productCode, count(*) AS n_item FROM baskets GROUP BY productCode
), pairs AS (
    SELECT a.productCode AS product_a, b.productCode AS product_b, count(*) AS n_orders
    FROM baskets a JOIN baskets b ON a.orderNumber = b.orderNumber AND a.productCode < b.productCode
    GROUP BY 1, 2 HAVING count(*) >= 5
)
SELECT product_a, product_b, n_orders, n_orders / n AS support, n_orders / ia.n_item AS confidence_ab,
       n_orders / ib.n_item AS confidence_ba, (n_orders / n) * n * n / (ia.n_item::DOUBLE * ib.n_item) AS lift
FROM pairs JOIN items ia ON ia.productCode = product_a JOIN items ib ON ib.productCode = product_b, n
