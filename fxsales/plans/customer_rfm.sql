-- Recency, frequency and monetary value per customer, in quintile scores.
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
), per AS (
    SELECT customerNumber, (1827 - max(orderDateId))::INTEGER AS recency_days, count(*) AS frequency,
           sum(revenue) AS monetary
    FROM totals GROUP BY customerNumber
), ranked AS (
    SELECT *, row_number() OVER (ORDER BY recency_days DESC, customerNumber) AS rr,
              row_number() OVER (ORDER BY frequency, customerNumber) AS fr,
              row_number() OVER (ORDER BY monetary, customerNumber) AS mr,
              count(*) OVER () AS n
    FROM per
)
SELECT customerNumber, recency_days, frequency, monetary,
       (floor(5 * (rr - 1) / n) + 1)::INTEGER AS r_score, (floor(5 * (fr - 1) / n) + 1)::INTEGER AS f_score,
       (floor(5 * (mr - 1) / n) + 1)::INTEGER AS m_score
FROM ranked
