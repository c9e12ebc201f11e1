-- Distinct order-line rows with their number of copies.
SELECT *, count(*) AS n_copies FROM order_lines GROUP BY ALL
