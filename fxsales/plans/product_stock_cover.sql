-- Days that each product's free stock lasts at the demand of the latest 90 days.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY orderNumber, orderLineNumber
                                     ORDER BY landed_at DESC, source_file DESC,
                                              productCode DESC NULLS LAST, orderDateId DESC NULLS LAST, quantityOrdered DESC NULLS LAST, status DESC NULLS LAST) AS rn
        FROM order_lines)
    WHERE rn = 1
), lines AS (
    SELECT *, coalesce(lower(trim(regexp_replace(status, '[\s\p{Z}]+', ' ', 'g'))), '') AS s,
           max(orderDateId) OVER () AS last_day
    FROM cur
), units AS (
    SELECT p.productCode, any_value(p.quantityInStock) AS quantityInStock,
           coalesce(sum(l.quantityOrdered) FILTER (s NOT IN ('cancelled', 'canceled') AND orderDateId >= last_day - 89), 0)::BIGINT AS units_90d,
           coalesce(sum(l.quantityOrdered) FILTER (s IN ('in process', 'on hold')), 0)::BIGINT AS units_open
    FROM products p LEFT JOIN lines l ON l.productCode = p.productCode
    GROUP BY p.productCode
)
SELECT productCode, quantityInStock, units_90d, units_open, quantityInStock - units_open AS units_free,
       CASE WHEN units_90d > 0 THEN 90.0::DOUBLE * (quantityInStock - units_open) / units_90d END AS days_cover
FROM units
