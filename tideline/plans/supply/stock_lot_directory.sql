-- One row per stock lot.
SELECT _id AS stock_id, buyer.firstname || ' ' || buyer.lastname AS buyer, cost.ttc AS cost_cents,
       item.product._id AS product_id, item.product.name AS product_name, item.meta.method AS method,
       item.meta.caliber AS caliber, item.meta.display.type AS preparation, item.meta.display.packaging AS packaging,
       item.supplier.name AS supplier_name,
       CAST(item.allocation.available."from" AS DATE) AS available_from,
       CAST(item.allocation.available."to" AS DATE) AS available_to,
       item.allocation.slicing.inventory.initial AS initial
FROM stock_lots
