-- Yearly change of each product line's gross profit by volume, price and mix.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY orderNumber, orderLineNumber
                                     ORDER BY landed_at DESC, source_file DESC,
                                              productCode DESC NULLS LAST, orderDateId DESC NULLS LAST, quantityOrdered DESC NULLS LAST, priceEach DESC NULLS LAST) AS rn
        FROM order_lines)
    WHERE rn = 1
), lines AS (
    SELECT p.productLine, p.productCode, c.year, quantityOrdered::DOUBLE AS q, priceEach, buyPrice
    FROM cur JOIN products p ON p.productCode = cur.productCode JOIN calendar_days c ON c.dateId = cur.orderDateId
    WHERE quantityOrdered IS NOT NULL AND priceEach IS NOT NULL AND NOT isnan(priceEach)
), by_line AS (
    SELECT productLine, year, sum(q) AS units, sum(q * (priceEach - buyPrice)) AS profit FROM lines GROUP BY ALL
), by_product AS (
    SELECT productLine, productCode, year, sum(q) AS units, sum(q * priceEach) / nullif(sum(q), 0) AS price FROM lines GROUP BY ALL
), prices AS (
    SELECT a.productLine, a.year, sum(a.units * (a.price - b.price)) AS effect
    FROM by_product a JOIN by_product b ON b.productCode = a.productCode AND b.year = a.year - 1
    WHERE a.units > 0 AND b.units > 0 GROUP BY ALL
), effects AS (
    SELECT a.productLine, a.year, a.profit, b.profit AS prev_profit,
           CASE WHEN b.units > 0 THEN (a.units - b.units) * b.profit / b.units END AS volume_effect,
           coalesce(prices.effect, 0) AS price_effect
    FROM by_line a JOIN by_line b ON b.productLine = a.productLine AND b.year = a.year - 1
    LEFT JOIN prices ON prices.productLine = a.productLine AND prices.year = a.year
)
SELECT *, profit - prev_profit - volume_effect - price_effect AS mix_effect FROM effects
