WITH banded AS (
    SELECT *,
           if(price IS NULL, 0, 1 + 10 * (rank() OVER (ORDER BY price NULLS LAST) - 1) // count(price) OVER ()) AS band
    FROM january_total
)
SELECT band::INT AS band, count(*) AS product_count, count(*) FILTER (units > 0) AS sold_count,
       min(price) AS min_price, max(price) AS max_price, sum(units)::BIGINT AS units, sum(revenue) AS revenue
FROM banded GROUP BY band
