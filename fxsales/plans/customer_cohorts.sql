-- Active customers per first-order month and month offset.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY orderNumber, orderLineNumber
                                     ORDER BY landed_at DESC, source_file DESC,
                                              customerNumber DESC NULLS LAST, orderDateId DESC NULLS LAST) AS rn
        FROM order_lines)
    WHERE rn = 1
), lines AS (
    SELECT *, CASE WHEN quantityOrdered IS NOT NULL AND priceEach IS NOT NULL AND NOT isnan(priceEach)
                   THEN quantityOrdered::DOUBLE * priceEach END AS revenue
    FROM cur
), months AS (
    SELECT DISTINCT customerNumber, c.year * 12 + c.month - 1 AS m
    FROM lines JOIN calendar_days c ON c.dateId = lines.orderDateId
), first AS (
    SELECT customerNumber, min(m) AS cohort FROM months GROUP BY customerNumber
), sizes AS (
    SELECT cohort, count(*) AS cohort_size FROM first GROUP BY cohort
), active AS (
    SELECT f.cohort, m.m - f.cohort AS month_offset, count(*) AS active_customers
    FROM months m JOIN first f USING (customerNumber) GROUP BY 1, 2
)
SELECT (cohort // 12)::INTEGER AS cohort_year, (cohort % 12 + 1)::INTEGER AS cohort_month,
       month_offset::INTEGER AS month_offset, active_customers, cohort_size,
       active_customers / cohort_size AS retention
FROM active JOIN sizes USING (cohort)
