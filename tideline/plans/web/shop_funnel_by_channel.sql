-- Shop funnel visitors per step by day, device and channel.
WITH ev AS (
    SELECT try_strptime(event_date, '%Y%m%d')::DATE AS event_day, event_timestamp, event_name, user_pseudo_id,
           user_id, device.category AS device_category, traffic_source.name AS traffic_name,
           traffic_source.source AS traffic_source, traffic_source.medium AS traffic_medium, event_params,
           ecommerce.transaction_id AS transaction_id, ecommerce.purchase_revenue AS purchase_revenue, items, feed,
           list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS ga_session_id,
           list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value AS page_location,
           list_filter(event_params, lambda p: p.key = 'page_title')[1].value.string_value AS page_title,
           list_filter(event_params, lambda p: p.key = 'checkout_category')[1].value.string_value AS checkout_category,
           list_filter(event_params, lambda p: p.key = 'event_action')[1].value.string_value AS event_action,
           list_filter(event_params, lambda p: p.key = 'event_label')[1].value.string_value AS event_label,
           list_filter(event_params, lambda p: p.key = 'subscription_rate')[1].value.string_value AS subscription_rate,
           list_filter(event_params, lambda p: p.key = 'transaction_id')[1].value.string_value AS param_transaction_id,
           list_filter(event_params, lambda p: p.key = 'user_type')[1].value.string_value AS user_type
    FROM web_events
    WHERE try_strptime(event_date, '%Y%m%d')::DATE BETWEEN DATE '2022-01-01' AND DATE '2024-12-31'
)
, steps AS (
    SELECT DISTINCT event_day, device_category, traffic_name, traffic_source, traffic_medium, user_pseudo_id,
           checkout_category, event_action, event_label, subscription_rate
    FROM ev WHERE event_name IN ('screenInteraction', 'orderComplete', 'addToCart', 'checkout')
)
, listed AS (
    SELECT 'shopFunnel' AS funnel, unnest(range(0, 8)) AS step
    UNION ALL SELECT 'subscriptionFunnel', unnest([0, 1, 2, 3, 4, 5, 6, 8, 9, 10])
    UNION ALL SELECT 'lockerFunnel', unnest([1, 2, 3])
    UNION ALL SELECT 'plusFunnel', unnest([4, 5, 6])
    UNION ALL SELECT 'giftcardFunnel', unnest([1, 2, 3, 4, 5])
),
hits AS (
    SELECT s.*, l.funnel, l.step FROM steps s JOIN listed l
      ON (l.step = 0 AND s.event_action = 'step0' AND s.checkout_category = 'outsideFunnel' AND s.event_label = l.funnel)
      OR (l.step >= 1 AND s.checkout_category = l.funnel AND s.event_label = 'step' || CAST(l.step AS VARCHAR))
)
, groups AS (SELECT DISTINCT event_day, device_category, traffic_name, traffic_source, traffic_medium FROM steps),
counts AS (
    SELECT event_day, device_category, traffic_name, traffic_source, traffic_medium, step,
           count(DISTINCT user_pseudo_id) AS visitors
    FROM hits WHERE funnel = 'shopFunnel' GROUP BY ALL
)
SELECT g.event_day, g.device_category, g.traffic_name, g.traffic_source, g.traffic_medium,
       CAST(l.step AS INTEGER) AS step, CAST(coalesce(c.visitors, 0) AS BIGINT) AS visitors
FROM groups g CROSS JOIN (SELECT step FROM listed WHERE funnel = 'shopFunnel') l
LEFT JOIN counts c ON c.step = l.step AND c.event_day IS NOT DISTINCT FROM g.event_day
 AND c.device_category IS NOT DISTINCT FROM g.device_category AND c.traffic_name IS NOT DISTINCT FROM g.traffic_name
 AND c.traffic_source IS NOT DISTINCT FROM g.traffic_source AND c.traffic_medium IS NOT DISTINCT FROM g.traffic_medium
