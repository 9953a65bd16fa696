WITH app AS (
    SELECT DISTINCT _id AS subscription_id, stripe_id, startingat IS NOT NULL AS active, price, quantity, rate
    FROM subscription_log QUALIFY rank() OVER (PARTITION BY _id ORDER BY _sdc_sequence DESC) = 1
), cadences(rate, cadence) AS (
    VALUES ('weekly', '1 week'), ('biweekly', '2 week'), ('fourweekly', '4 week'), ('monthly', '1 month')
), provider AS (
    SELECT DISTINCT id, coalesce(status, '') <> 'canceled' AS active, plan.amount AS price, quantity,
           plan."interval" AS period, plan.interval_count AS periods
    FROM provider_objects WHERE object = 'subscription'
)
SELECT a.subscription_id, coalesce(a.stripe_id, p.id) AS stripe_id, a.active AS app_active, p.active AS provider_active,
       a.price AS app_price, p.price AS provider_price, a.quantity AS app_quantity, p.quantity AS provider_quantity,
       a.rate AS app_rate, p.period AS provider_interval, p.periods AS provider_interval_count,
       CASE WHEN p.id IS NULL THEN 'missing_at_provider'
            WHEN a.subscription_id IS NULL THEN 'missing_in_app'
            WHEN a.active <> p.active THEN 'status_differs'
            WHEN a.price IS DISTINCT FROM p.price THEN 'price_differs'
            WHEN a.quantity IS DISTINCT FROM p.quantity THEN 'quantity_differs'
            WHEN a.rate IS NULL AND p.period IS NULL AND p.periods IS NULL THEN 'agrees'
            WHEN c.cadence IS NULL OR p.period IS NULL OR p.periods IS NULL OR c.cadence <> p.periods || ' ' || p.period
            THEN 'cadence_differs'
            ELSE 'agrees' END AS finding
FROM app a FULL JOIN provider p ON a.stripe_id = p.id LEFT JOIN cadences c ON a.rate = c.rate
