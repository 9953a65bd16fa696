-- Most recently created pickup point per e-mail text.
SELECT email, _id AS place_id, name, description, createdat
FROM (
    SELECT *, row_number() OVER (PARTITION BY email ORDER BY createdat DESC, _id DESC) AS rn FROM pickup_points
) WHERE rn = 1
