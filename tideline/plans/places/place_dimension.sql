-- One row per pickup point with postcode areas, geocode, age at 2025-01-01 and delivery type.
WITH points AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY _id ORDER BY name DESC NULLS LAST, createdat DESC NULLS LAST,
                                     description DESC NULLS LAST) AS rn
        FROM pickup_points
    ) WHERE rn = 1
),
areas AS (
    SELECT code_postal, min(nom_departement) AS department, min(nom_region) AS region, min(zone) AS zone
    FROM postcode_areas GROUP BY code_postal
)
SELECT p._id AS place_id, p.name, right(p.description, 5) AS postcode, a.department, a.region, a.zone,
       CAST(p.lat AS VARCHAR) || ',' || CAST(p.lng AS VARCHAR) AS geocode,
       '+33' || substr(p.phone, 2, 9) AS phone,
       CAST(DATE '2025-01-01' - CAST(p.createdat AS DATE) AS INTEGER) AS age_days,
       CAST(2025 * 12 + 1 - (year(p.createdat) * 12 + month(p.createdat)) AS INTEGER) AS age_months,
       CAST(2025 - year(p.createdat) AS INTEGER) AS age_years,
       CASE WHEN contains(p.name, 'Livraison') THEN 'home' ELSE 'pickup' END AS delivery_type
FROM points p
LEFT JOIN areas a ON a.code_postal = right(p.description, 5)
