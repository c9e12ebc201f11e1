-- Monthly sales as known at the end of each month: the current lines are picked anew for every closing.
WITH closings AS (
    SELECT unnest(generate_series(date_trunc('month', min(landed_at)::TIMESTAMP), date_trunc('month', max(landed_at)::TIMESTAMP), INTERVAL 1 MONTH)) AS closing
    FROM order_lines
), known AS (
    SELECT closing, l.*, row_number() OVER (PARTITION BY closing, orderNumber, orderLineNumber
                                            ORDER BY landed_at DESC, source_file DESC,
                                                     orderDateId DESC NULLS LAST, quantityOrdered DESC NULLS LAST, priceEach DESC NULLS LAST) AS rn
    FROM closings JOIN order_lines l ON l.landed_at::TIMESTAMP < closing + INTERVAL 1 MONTH
), sums AS (
    SELECT closing, c.year, c.month, count(*) AS n_lines, coalesce(sum(quantityOrdered), 0)::BIGINT AS units,
           coalesce(sum(CASE WHEN NOT isnan(priceEach) THEN quantityOrdered::DOUBLE * priceEach END), 0)::DOUBLE AS revenue
    FROM known JOIN calendar_days c ON c.dateId = known.orderDateId
    WHERE rn = 1 GROUP BY ALL
), finals AS (
    SELECT year, month, revenue AS final FROM sums WHERE closing = (SELECT max(closing) FROM closings)
)
SELECT year(closing)::INT AS closing_year, month(closing)::INT AS closing_month, s.year, s.month, n_lines, units, revenue,
       revenue / nullif(final, 0) AS completeness
FROM sums s LEFT JOIN finals f ON f.year = s.year AND f.month = s.month
