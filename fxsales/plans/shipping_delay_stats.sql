-- Days from order to shipment and on-time share per office and order year.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY orderNumber, orderLineNumber
                                     ORDER BY landed_at DESC, source_file DESC,
                                              officeCode DESC NULLS LAST, orderDateId DESC NULLS LAST, requiredDateId DESC NULLS LAST, shippedDateId DESC NULLS LAST) AS rn
        FROM order_lines)
    WHERE rn = 1
), lines AS (
    SELECT *, CASE WHEN quantityOrdered IS NOT NULL AND priceEach IS NOT NULL AND NOT isnan(priceEach)
                   THEN quantityOrdered::DOUBLE * priceEach END AS revenue
    FROM cur
), orders AS (
    SELECT orderNumber, min(orderDateId) AS order_day, max(shippedDateId) AS ship_day,
           min(requiredDateId) AS required_day, min(officeCode) AS officeCode
    FROM lines GROUP BY orderNumber HAVING max(shippedDateId) IS NOT NULL
)
SELECT officeCode, c.year, count(*) AS n_orders, avg(ship_day - order_day) AS avg_delay,
       max(ship_day - order_day) AS max_delay,
       avg(CASE WHEN ship_day <= required_day THEN 1.0 ELSE 0.0 END)::DOUBLE AS on_time_share
FROM orders JOIN calendar_days c ON c.dateId = orders.order_day
GROUP BY officeCode, c.year
