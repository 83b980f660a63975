WITH point AS (
    SELECT date_id, unnest(range(15))::INT AS age_days FROM january
),
known AS (
    SELECT date_id, age_days, sales
    FROM point
    LEFT JOIN sales_ingestions
        ON orderdate_utc = date_id AND coalesce(epoch_us(insert_timestamp_utc) < epoch_us(date_id + age_days + 1), true)
    QUALIFY row_number() OVER (
        PARTITION BY date_id, age_days, sku_id, order_id ORDER BY insert_timestamp_utc DESC NULLS LAST, ingest_seq
    ) = 1
)
SELECT date_id, age_days, coalesce(sum(sales), 0)::BIGINT AS known_units, coalesce(units, 0) AS final_units,
       known_units / nullif(final_units, 0) AS share
FROM known LEFT JOIN (SELECT date_id, sum(units)::BIGINT AS units FROM sku_day GROUP BY date_id) USING (date_id)
GROUP BY date_id, age_days, units
