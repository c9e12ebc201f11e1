-- Least squares of total_sales on quantity, price and status index, in closed form from covariances.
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
), train AS (
    SELECT quantityOrdered::DOUBLE AS x1, priceEach AS x2, status_index AS x3, total_sales AS y
    FROM indexed WHERE bucket < 80
), m AS (
    SELECT count(*) AS n, avg(x1) AS m1, avg(x2) AS m2, avg(x3) AS m3, avg(y) AS my,
           var_pop(x1) AS a, covar_pop(x1, x2) AS b, covar_pop(x1, x3) AS c, var_pop(x2) AS d,
           covar_pop(x2, x3) AS e, var_pop(x3) AS f,
           covar_pop(x1, y) AS g, covar_pop(x2, y) AS h, covar_pop(x3, y) AS i
    FROM train
), cof AS (
    SELECT *, d * f - e * e AS A11, -(b * f - c * e) AS A12, b * e - c * d AS A13,
              a * f - c * c AS A22, -(a * e - b * c) AS A23, a * d - b * b AS A33
    FROM m
), w AS (
    SELECT *, a * A11 + b * A12 + c * A13 AS det FROM cof
), coef AS (
    SELECT n, (A11 * g + A12 * h + A13 * i) / det AS w1, (A12 * g + A22 * h + A23 * i) / det AS w2,
           (A13 * g + A23 * h + A33 * i) / det AS w3, m1, m2, m3, my
    FROM w
), model AS (
    SELECT n, w1, w2, w3, my - w1 * m1 - w2 * m2 - w3 * m3 AS b0 FROM coef
)
SELECT 'quantityOrdered' AS term, w1 AS estimate FROM model
UNION ALL SELECT 'priceEach', w2 FROM model
UNION ALL SELECT 'status_index', w3 FROM model
UNION ALL SELECT 'intercept', b0 FROM model
