-- Order lines without their nine identifier and date-key columns.
SELECT quantityOrdered, priceEach, status, source_file, landed_at FROM order_lines
