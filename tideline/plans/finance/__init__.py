"""Finance: payment-provider charges and invoices, coupons, ledger and revenue checks."""
