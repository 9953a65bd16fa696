-- Visitors per day, device and channel for key events, checkout categories and category/action pairs.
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
, measures(measure, kind, a, b) AS (
    VALUES ('first_visit', 'event', 'first_visit', NULL), ('session_start', 'event', 'session_start', NULL),
           ('screenInteraction', 'event', 'screenInteraction', NULL),
           ('view_search_results', 'event', 'view_search_results', NULL), ('add_to_cart', 'event', 'add_to_cart', NULL),
           ('remove_from_cart', 'event', 'remove_from_cart', NULL), ('purchase', 'event', 'purchase', NULL),
           ('subscriptionFunnel', 'category', 'subscriptionFunnel', NULL),
           ('outsideFunnel', 'category', 'outsideFunnel', NULL), ('shopFunnel', 'category', 'shopFunnel', NULL),
           ('subscriptionFunnel/searchPlace', 'pair', 'subscriptionFunnel', 'searchPlace'),
           ('subscriptionFunnel/selectPlace', 'pair', 'subscriptionFunnel', 'selectPlace'),
           ('subscriptionFunnel/viewPlace', 'pair', 'subscriptionFunnel', 'viewPlace'),
           ('subscriptionFunnel/allergies', 'pair', 'subscriptionFunnel', 'allergies'),
           ('subscriptionFunnel/quantity', 'pair', 'subscriptionFunnel', 'quantity'),
           ('subscriptionFunnel/rate', 'pair', 'subscriptionFunnel', 'rate'),
           ('subscriptionFunnel/login', 'pair', 'subscriptionFunnel', 'login'),
           ('outsideFunnel/searchPlace', 'pair', 'outsideFunnel', 'searchPlace'),
           ('outsideFunnel/viewPlace', 'pair', 'outsideFunnel', 'viewPlace'),
           ('outsideFunnel/selectPlace', 'pair', 'outsideFunnel', 'selectPlace'),
           ('outsideFunnel/login', 'pair', 'outsideFunnel', 'login')
),
groups AS (
    SELECT DISTINCT event_day, device_category, traffic_name, traffic_source, traffic_medium FROM ev
),
matched AS (
    SELECT e.event_day, e.device_category, e.traffic_name, e.traffic_source, e.traffic_medium, m.measure,
           count(DISTINCT e.user_pseudo_id) AS visitors
    FROM ev e JOIN measures m ON (m.kind = 'event' AND e.event_name = m.a)
        OR (m.kind = 'category' AND e.event_name = 'screenInteraction' AND e.checkout_category = m.a)
        OR (m.kind = 'pair' AND e.event_name = 'screenInteraction' AND e.checkout_category = m.a AND e.event_action = m.b)
    GROUP BY ALL
)
SELECT g.event_day, g.device_category, g.traffic_name, g.traffic_source, g.traffic_medium, m.measure,
       CAST(coalesce(x.visitors, 0) AS BIGINT) AS visitors
FROM groups g CROSS JOIN measures m
LEFT JOIN matched x
  ON x.measure = m.measure AND x.event_day IS NOT DISTINCT FROM g.event_day
 AND x.device_category IS NOT DISTINCT FROM g.device_category AND x.traffic_name IS NOT DISTINCT FROM g.traffic_name
 AND x.traffic_source IS NOT DISTINCT FROM g.traffic_source AND x.traffic_medium IS NOT DISTINCT FROM g.traffic_medium
