-- Each customer's cumulative revenue, order by order.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY orderNumber, orderLineNumber
                                     ORDER BY landed_at DESC, source_file DESC,
                                              customerNumber DESC NULLS LAST, orderDateId DESC NULLS LAST, quantityOrdered DESC NULLS LAST, priceEach DESC NULLS LAST) AS rn
        FROM order_lines)
    WHERE rn = 1
), lines AS (
    SELECT *, CASE WHEN quantityOrdered IS NOT NULL AND priceEach IS NOT NULL AND NOT isnan(priceEach)
                   THEN quantityOrdered::DOUBLE * priceEach END AS revenue
    FROM cur
), totals AS (
    SELECT orderNumber, min(customerNumber) AS customerNumber, min(orderDateId) AS orderDateId,
           coalesce(sum(revenue), 0)::DOUBLE AS revenue
    FROM lines GROUP BY orderNumber
)
SELECT customerNumber, orderNumber, orderDateId, revenue,
       row_number() OVER w AS order_seq,
       sum(revenue) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_revenue
FROM totals
WINDOW w AS (PARTITION BY customerNumber ORDER BY orderDateId, orderNumber)
