-- Order lines that break at least one rule, with every broken rule in order.
WITH checked AS (
    SELECT l.orderNumber, l.orderLineNumber, l.source_file, l.landed_at,
           list_filter([
               CASE WHEN l.status IS NULL THEN 'status_null' END,
               CASE WHEN l.status IS NOT NULL AND l.status NOT IN
                    ('Shipped', 'In Process', 'On Hold', 'Cancelled', 'Resolved', 'Disputed') THEN 'status_unknown' END,
               CASE WHEN l.quantityOrdered IS NULL THEN 'quantity_null' END,
               CASE WHEN l.quantityOrdered <= 0 THEN 'quantity_nonpositive' END,
               CASE WHEN l.priceEach IS NULL OR isnan(l.priceEach) THEN 'price_null' END,
               CASE WHEN NOT EXISTS (SELECT 1 FROM products p WHERE p.productCode = l.productCode)
                    THEN 'product_unknown' END,
               CASE WHEN NOT EXISTS (SELECT 1 FROM customer_accounts a WHERE a.customerNumber = l.customerNumber)
                    THEN 'customer_unknown' END,
               CASE WHEN NOT EXISTS (SELECT 1 FROM calendar_days c WHERE c.dateId = l.orderDateId)
                    THEN 'date_outside' END,
               CASE WHEN l.shippedDateId < l.orderDateId THEN 'shipped_before_order' END
           ], lambda x: x IS NOT NULL) AS reasons
    FROM order_lines l
)
SELECT * FROM checked WHERE len(reasons) > 0
