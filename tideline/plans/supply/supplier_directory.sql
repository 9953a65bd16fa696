-- Distinct suppliers of the stock lots, fisher when a catch method is named.
WITH lots AS (
    SELECT _id, item.supplier._id AS supplier_id, item.supplier.name AS name, item.supplier.harbor.name AS harbor,
           item.supplier.boat.name AS boat, item.meta.method AS method
    FROM stock_lots WHERE item.supplier._id IS NOT NULL
),
latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY supplier_id ORDER BY _id DESC) AS rn FROM lots)
    WHERE rn = 1
),
methods AS (
    SELECT supplier_id, count(DISTINCT method) AS methods FROM lots GROUP BY supplier_id
)
SELECT l.supplier_id, l.name, l.harbor, l.boat, CAST(m.methods AS BIGINT) AS methods,
       CASE WHEN m.methods > 0 THEN 'fisher' ELSE 'supplier' END AS supplier_type
FROM latest l JOIN methods m USING (supplier_id)
