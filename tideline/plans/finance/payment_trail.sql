WITH paid AS (
    SELECT _id AS order_id, payment.stripe.chargeid AS charge_id, payment.price.ttc AS order_cents,
           coalesce(payment.refundedprice.ttc, 0) AS refund, payment.status AS status
    FROM sale_docs QUALIFY row_number() OVER (PARTITION BY _id ORDER BY updatedat DESC, status DESC NULLS LAST,
        charge_id DESC NULLS LAST, order_cents DESC NULLS LAST, refund DESC) = 1
), charged AS (
    SELECT id, amount, coalesce(amount_refunded, 0) AS refund FROM charges WHERE status = 'succeeded'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _sdc_extracted_at DESC) = 1
), booked AS (
    SELECT source, sum(amount)::BIGINT AS amount FROM (SELECT DISTINCT id, source, amount, "type" FROM ledger_entries)
    WHERE "type" IN ('charge', 'payment') AND source IS NOT NULL GROUP BY source
), ids AS (
    SELECT id FROM charged UNION SELECT source FROM booked
), listed AS (
    SELECT order_id, charge_id, order_cents, refund FROM paid WHERE charge_id IS NOT NULL OR status IN ('paid', 'refunded')
), entries AS (
    FROM listed UNION ALL
    SELECT NULL, id, NULL, 0 FROM ids WHERE id NOT IN (SELECT charge_id FROM listed WHERE charge_id IS NOT NULL)
)
SELECT order_id, charge_id, order_cents, c.amount AS charge_cents, b.amount AS ledger_cents,
       e.refund AS order_refund_cents, coalesce(c.refund, 0) AS charge_refund_cents,
       CASE WHEN c.id IS NULL THEN 'missing_charge'
            WHEN order_id IS NULL THEN 'missing_order'
            WHEN b.source IS NULL THEN 'missing_in_ledger'
            WHEN order_cents IS DISTINCT FROM c.amount OR c.amount <> b.amount THEN 'amount_differs'
            WHEN e.refund <> c.refund THEN 'refund_differs'
            ELSE 'agrees' END AS finding
FROM entries e LEFT JOIN charged c ON c.id = charge_id LEFT JOIN booked b ON b.source = charge_id
