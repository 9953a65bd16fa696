WITH events AS (
    SELECT user_pseudo_id AS visitor, event_timestamp AS moment, event_name, ecommerce.transaction_id AS transaction_id,
           ecommerce.purchase_revenue AS revenue,
           nullif(lower(trim(list_filter(event_params, lambda p: p.key = 'campaign')[1].value.string_value)), '') AS campaign
    FROM web_events
), purchases AS (
    SELECT * FROM events WHERE event_name = 'purchase' AND transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY moment, visitor, revenue DESC NULLS LAST) = 1
), touches AS (
    SELECT visitor, moment, min(campaign) AS campaign FROM events WHERE campaign IS NOT NULL GROUP BY ALL
), credited AS (
    SELECT t.campaign, date_trunc('month', make_timestamp(p.moment))::DATE AS month, coalesce(p.revenue, 0) AS revenue
    FROM purchases p ASOF JOIN touches t ON p.visitor = t.visitor AND p.moment >= t.moment
    WHERE p.moment - t.moment <= 30 * 86400000000
), costs AS (
    SELECT nullif(lower(trim(campaign_name)), '') AS campaign, date_trunc('month', date AT TIME ZONE 'UTC')::DATE AS month,
           coalesce(sum(cost_micros), 0) / 1000000 AS cost
    FROM ad_reports WHERE report = 'campaign' GROUP BY ALL HAVING campaign IS NOT NULL
), sales AS (
    SELECT campaign, month, count(*) AS purchases, sum(revenue) AS revenue FROM credited GROUP BY ALL
)
SELECT campaign, month, coalesce(cost, 0) AS cost, coalesce(purchases, 0) AS purchases, coalesce(revenue, 0) AS revenue,
       CASE WHEN cost > 0 THEN coalesce(revenue, 0) / cost END AS return_on_cost
FROM costs FULL JOIN sales USING (campaign, month)
