WITH products AS (
    SELECT DISTINCT _id, name, "type", latinname, faocode, allergens FROM app_documents WHERE collection = 'products'
    QUALIFY rank() OVER (PARTITION BY _id ORDER BY _sdc_sequence DESC) = 1
), listed AS (
    SELECT DISTINCT _id, trim(allergen.value) AS allergen FROM (SELECT _id, unnest(allergens) AS allergen FROM products)
    WHERE trim(allergen.value) <> ''
), stocked AS (
    SELECT DISTINCT item.product._id AS _id, item.meta.method AS method, item.meta.display."type" AS preparation,
           item.image.url AS image FROM stock_lots
)
SELECT p._id AS product_id, name AS product_name, "type" AS product_type, latinname AS latin_name, faocode AS fao_code,
       allergen, method, preparation, image
FROM products p LEFT JOIN listed l ON p._id = l._id LEFT JOIN stocked s ON p._id = s._id
