-- Repeatable 80/20 split by the MD5 bucket of the line's key fields.
WITH b AS (
    SELECT orderNumber, orderLineNumber, landed_at,
           (('0x' || substr(md5(concat_ws('|', '42', orderNumber::VARCHAR, orderLineNumber::VARCHAR,
                coalesce(productCode, ''), coalesce(employeeNumber::VARCHAR, ''))), 1, 8))::BIGINT % 100)::INTEGER
               AS bucket
    FROM order_lines
)
SELECT *, CASE WHEN bucket < 80 THEN 'train' ELSE 'test' END AS side FROM b
