-- Every subscription version that records a cancellation.
SELECT _id AS subscription_id, _sdc_sequence AS sequence, CAST(unsubscribed."at" AS DATE) AS cancel_date,
       unsubscribed.reason AS reason, unsubscribed.detailedreason AS detailed_reason, "user".email AS email,
       'https://admin.example.com/subscriptions/' || _id AS link
FROM subscription_log
WHERE unsubscribed."at" IS NOT NULL
