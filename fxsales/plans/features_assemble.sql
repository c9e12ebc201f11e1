-- Feature vector [quantity, price, status index] and label per kept line.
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
)
SELECT orderNumber, orderLineNumber, landed_at, [quantityOrdered::DOUBLE, priceEach, status_index] AS features,
       total_sales
FROM indexed
