-- Every event row with one typed column per known parameter key (first occurrence wins).
SELECT try_strptime(event_date, '%Y%m%d')::DATE AS event_day, event_timestamp, event_name, user_pseudo_id, feed,
       list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS ga_session_id,
       list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value AS page_location,
       list_filter(event_params, lambda p: p.key = 'page_title')[1].value.string_value AS page_title,
       list_filter(event_params, lambda p: p.key = 'checkout_category')[1].value.string_value AS checkout_category,
       list_filter(event_params, lambda p: p.key = 'event_action')[1].value.string_value AS event_action,
       list_filter(event_params, lambda p: p.key = 'event_label')[1].value.string_value AS event_label,
       list_filter(event_params, lambda p: p.key = 'subscription_rate')[1].value.string_value AS subscription_rate,
       list_filter(event_params, lambda p: p.key = 'transaction_id')[1].value.string_value AS transaction_id,
       list_filter(event_params, lambda p: p.key = 'user_type')[1].value.string_value AS user_type,
       list_filter(event_params, lambda p: p.key = 'medium')[1].value.string_value AS medium,
       list_filter(event_params, lambda p: p.key = 'campaign')[1].value.string_value AS campaign,
       list_filter(event_params, lambda p: p.key = 'source')[1].value.string_value AS source,
       list_filter(event_params, lambda p: p.key = 'session_engaged')[1].value.string_value AS session_engaged
FROM web_events
