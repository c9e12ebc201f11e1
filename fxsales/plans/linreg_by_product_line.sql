-- Two-feature least squares per product line, in closed form from covariances.
WITH kept AS (
    SELECT *, quantityOrdered::DOUBLE * priceEach AS total_sales,
           (('0x' || substr(md5(concat_ws('|', '42', orderNumber::VARCHAR, orderLineNumber::VARCHAR,
                coalesce(productCode, ''), coalesce(employeeNumber::VARCHAR, ''))), 1, 8))::BIGINT % 100) AS bucket
    FROM order_lines
    WHERE status IS NOT NULL AND quantityOrdered IS NOT NULL AND priceEach IS NOT NULL AND NOT isnan(priceEach)
), vocab AS (
    SELECT status, count(*) AS n,
           (row_number() OVER (ORDER BY count(*) DESC, status) - 1)::DOUBLE AS status_index
    FROM kept GROUP BY status
), indexed AS (
    SELECT kept.*, vocab.status_index FROM kept JOIN vocab USING (status)
), rows AS (
    SELECT p.productLine, quantityOrdered::DOUBLE AS x1, priceEach AS x2, total_sales AS y, bucket
    FROM kept JOIN products p ON p.productCode = kept.productCode
), s AS (
    SELECT productLine, count(*) AS train_rows, var_pop(x1) AS v1, var_pop(x2) AS v2, covar_pop(x1, x2) AS c12,
           covar_pop(x1, y) AS c1y, covar_pop(x2, y) AS c2y, avg(x1) AS m1, avg(x2) AS m2, avg(y) AS my
    FROM rows WHERE bucket < 80 GROUP BY productLine
), f AS (
    SELECT productLine, train_rows, (c1y * v2 - c2y * c12) / (v1 * v2 - c12 * c12) AS coef_quantity,
           (c2y * v1 - c1y * c12) / (v1 * v2 - c12 * c12) AS coef_price, m1, m2, my
    FROM s
), fit AS (
    SELECT *, my - coef_quantity * m1 - coef_price * m2 AS intercept FROM f
), err AS (
    SELECT r.productLine, count(*) AS test_rows,
           sqrt(avg(power(y - (intercept + coef_quantity * x1 + coef_price * x2), 2))) AS rmse
    FROM rows r JOIN fit USING (productLine) WHERE bucket >= 80 GROUP BY r.productLine
)
SELECT productLine, train_rows, coalesce(test_rows, 0) AS test_rows, coef_quantity, coef_price, intercept, rmse
FROM fit LEFT JOIN err USING (productLine)
