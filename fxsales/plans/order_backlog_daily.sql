-- Lines and orders waiting for shipment on each calendar day.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY orderNumber, orderLineNumber
                                     ORDER BY landed_at DESC, source_file DESC,
                                              orderDateId DESC NULLS LAST, shippedDateId DESC NULLS LAST, quantityOrdered DESC NULLS LAST, priceEach DESC NULLS LAST, status DESC NULLS LAST) AS rn
        FROM order_lines)
    WHERE rn = 1
), lines AS (
    SELECT *, CASE WHEN quantityOrdered IS NOT NULL AND priceEach IS NOT NULL AND NOT isnan(priceEach)
                   THEN quantityOrdered::DOUBLE * priceEach END AS revenue
    FROM cur
    WHERE coalesce(lower(trim(regexp_replace(status, '[\s\p{Z}]+', ' ', 'g'))), '') NOT IN ('cancelled', 'canceled')
)
SELECT c.dateId, c.fullDate, count(l.orderNumber) AS n_lines, count(DISTINCT l.orderNumber) AS n_orders,
       coalesce(sum(l.revenue), 0)::DOUBLE AS open_value
FROM calendar_days c
LEFT JOIN lines l ON l.orderDateId <= c.dateId AND coalesce(l.shippedDateId, 2147483647) > c.dateId
GROUP BY c.dateId, c.fullDate
