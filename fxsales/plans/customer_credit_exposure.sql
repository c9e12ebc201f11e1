-- Open (in process, on hold) line value per customer against its credit limit.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY orderNumber, orderLineNumber
                                     ORDER BY landed_at DESC, source_file DESC,
                                              customerNumber DESC NULLS LAST, quantityOrdered DESC NULLS LAST, priceEach DESC NULLS LAST, status DESC NULLS LAST) AS rn
        FROM order_lines)
    WHERE rn = 1
), lines AS (
    SELECT *, CASE WHEN quantityOrdered IS NOT NULL AND priceEach IS NOT NULL AND NOT isnan(priceEach)
                   THEN quantityOrdered::DOUBLE * priceEach END AS revenue
    FROM cur
), normed AS (
    SELECT *, lower(trim(regexp_replace(status, '[\s\p{Z}]+', ' ', 'g'))) AS s FROM lines
), per AS (
    SELECT customerNumber, sum(revenue) AS open_value FROM normed
    WHERE s IN ('in process', 'on hold') GROUP BY customerNumber
)
SELECT a.customerNumber, a.creditLimit, open_value,
       CASE WHEN a.creditLimit IS NOT NULL AND a.creditLimit <> 0 THEN open_value / a.creditLimit END AS utilization,
       open_value > a.creditLimit AS over_limit
FROM customer_accounts a JOIN per ON per.customerNumber = a.customerNumber
WHERE open_value > 0
