-- The ten customers with the highest revenue from current lines.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY orderNumber, orderLineNumber
                                     ORDER BY landed_at DESC, source_file DESC,
                                              customerNumber DESC NULLS LAST, quantityOrdered DESC NULLS LAST, priceEach DESC NULLS LAST) AS rn
        FROM order_lines)
    WHERE rn = 1
), lines AS (
    SELECT *, CASE WHEN quantityOrdered IS NOT NULL AND priceEach IS NOT NULL AND NOT isnan(priceEach)
                   THEN quantityOrdered::DOUBLE * priceEach END AS revenue
    FROM cur
), per AS (
    SELECT customerNumber, count(DISTINCT orderNumber) AS n_orders, coalesce(sum(revenue), 0)::DOUBLE AS revenue
    FROM lines GROUP BY customerNumber
), ranked AS (
    SELECT *, row_number() OVER (ORDER BY revenue DESC, customerNumber) AS rank FROM per
)
SELECT rank::INTEGER AS rank, r.customerNumber, c.customerName, c.country, n_orders, revenue
FROM ranked r LEFT JOIN customer_accounts c ON c.customerNumber = r.customerNumber
WHERE rank <= 10
