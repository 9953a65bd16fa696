WITH orders AS (
    SELECT "user"._id AS user_id, createdat, coalesce(payment.price.ttc, 0) AS cents, payment.status AS status
    FROM sale_docs QUALIFY row_number() OVER (PARTITION BY _id ORDER BY updatedat DESC, status DESC NULLS LAST,
        user_id DESC NULLS LAST, cents DESC) = 1
), paid AS (
    SELECT *, min(createdat) OVER (PARTITION BY user_id) AS first_order FROM orders
    WHERE user_id IS NOT NULL AND (status IS NULL OR status = 'paid')
), signed_in AS (
    SELECT DISTINCT user_pseudo_id, user_id FROM web_events WHERE user_id IS NOT NULL
), contacts AS (
    SELECT s.user_id, e.event_timestamp AS seen, e.traffic_source.source AS source, e.traffic_source.medium AS medium
    FROM signed_in s JOIN web_events e USING (user_pseudo_id)
    QUALIFY row_number() OVER (PARTITION BY s.user_id ORDER BY seen, source NULLS LAST, medium NULLS LAST) = 1
)
SELECT c.source, c.medium, date_trunc('month', first_order)::DATE AS first_month, count(DISTINCT p.user_id) AS customers,
       count(*) AS orders, coalesce(sum(cents) FILTER (createdat < first_order + INTERVAL 2160 HOUR), 0) / 100 AS revenue_90_days,
       sum(cents) / 100 AS revenue
FROM paid p LEFT JOIN contacts c ON c.user_id = p.user_id AND c.seen <= epoch_us(first_order) GROUP BY ALL
