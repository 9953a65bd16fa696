-- Sessions, visitors, users and event-session counts per day, device, campaign tags and channel.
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
           list_filter(event_params, lambda p: p.key = 'user_type')[1].value.string_value AS user_type,
           lower(list_filter(event_params, lambda p: p.key = 'medium')[1].value.string_value) AS medium,
           lower(list_filter(event_params, lambda p: p.key = 'campaign')[1].value.string_value) AS campaign,
           lower(list_filter(event_params, lambda p: p.key = 'source')[1].value.string_value) AS source,
           list_filter(event_params, lambda p: p.key = 'session_engaged')[1].value.string_value AS session_engaged
    FROM web_events
    WHERE try_strptime(event_date, '%Y%m%d')::DATE BETWEEN DATE '2022-01-01' AND DATE '2024-12-31'
)
, sessions AS (
    SELECT event_day, device_category, traffic_name, traffic_source, traffic_medium, user_id, user_pseudo_id,
           ga_session_id AS session_id, max(medium) AS medium, max(campaign) AS campaign, max(source) AS source,
           max(session_engaged) AS session_engaged,
           max(CASE WHEN event_name = 'screenInteraction' AND ga_session_id IS NOT NULL THEN 1 ELSE 0 END) AS f1,
           max(CASE WHEN event_name = 'signInCheck' AND ga_session_id IS NOT NULL THEN 1 ELSE 0 END) AS f2,
           max(CASE WHEN event_name = 'orderComplete' AND ga_session_id IS NOT NULL THEN 1 ELSE 0 END) AS f3,
           max(CASE WHEN event_name = 'checkout' AND ga_session_id IS NOT NULL THEN 1 ELSE 0 END) AS f4,
           max(CASE WHEN event_name = 'add_to_cart' AND ga_session_id IS NOT NULL THEN 1 ELSE 0 END) AS f5,
           max(CASE WHEN event_name = 'purchase' AND ga_session_id IS NOT NULL THEN 1 ELSE 0 END) AS f6,
           max(CASE WHEN event_name = 'first_visit' AND ga_session_id IS NOT NULL THEN 1 ELSE 0 END) AS f7,
           max(CASE WHEN event_name = 'session_start' AND ga_session_id IS NOT NULL THEN 1 ELSE 0 END) AS f8,
           max(CASE WHEN event_name = 'signUp' AND ga_session_id IS NOT NULL THEN 1 ELSE 0 END) AS f9,
           max(CASE WHEN event_name = 'signIn' AND ga_session_id IS NOT NULL THEN 1 ELSE 0 END) AS f10
    FROM ev GROUP BY ALL
)
SELECT event_day, device_category, medium, campaign, source, traffic_name, traffic_source, traffic_medium,
       CAST(count(DISTINCT session_id) AS BIGINT) AS sessions, CAST(count(DISTINCT user_pseudo_id) AS BIGINT) AS visitors,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users,
       CAST(sum(TRY_CAST(session_engaged AS INTEGER)) AS BIGINT) AS engaged_sessions,
       CAST(sum(f1) AS BIGINT) AS sessions_screenInteraction, CAST(sum(f2) AS BIGINT) AS sessions_signInCheck,
       CAST(sum(f3) AS BIGINT) AS sessions_orderComplete, CAST(sum(f4) AS BIGINT) AS sessions_checkout,
       CAST(sum(f5) AS BIGINT) AS sessions_add_to_cart, CAST(sum(f6) AS BIGINT) AS sessions_purchase,
       CAST(sum(f7) AS BIGINT) AS sessions_first_visit, CAST(sum(f8) AS BIGINT) AS sessions_session_start,
       CAST(sum(f9) AS BIGINT) AS sessions_signUp, CAST(sum(f10) AS BIGINT) AS sessions_signIn
FROM sessions
GROUP BY event_day, device_category, medium, campaign, source, traffic_name, traffic_source, traffic_medium
