-- Quantity times unit price for every order line.
SELECT orderNumber, orderLineNumber, landed_at, quantityOrdered, priceEach,
       quantityOrdered::DOUBLE * priceEach AS total_sales
FROM order_lines
