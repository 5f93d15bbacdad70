-- uses: order_touches
WITH weighed AS (
    SELECT *, coalesce(pow(0.5, (epoch_us(order_ts) - epoch_us(event_ts)) / (168 * 3600e6)), 1) AS weight
    FROM order_touches
)
SELECT channel, count(DISTINCT transaction_id) AS orders_touched, sum(even) AS linear_orders,
       sum(by_recency) AS decay_orders
FROM (
    SELECT *, 1 / count(*) OVER (PARTITION BY transaction_id) AS even,
           weight / sum(weight) OVER (PARTITION BY transaction_id) AS by_recency
    FROM weighed
)
GROUP BY channel
