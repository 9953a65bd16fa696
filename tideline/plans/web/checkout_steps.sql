-- Distinct checkout interactions.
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
SELECT * FROM steps
