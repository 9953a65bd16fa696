-- Conformed pickup points with first opening day and service day.
SELECT _id AS place_id, name, description, right(description, 5) AS postcode, email, phone, lat, lng,
       nullif(storage, '') AS storage, nullif(icebox, '') AS icebox, nullif("comment", '') AS comment,
       shipping.delay AS delay, shipping.company AS company,
       openings[1].value."day" AS first_day,
       CASE WHEN shipping.delay = 0 THEN
                CASE openings[1].value."day" WHEN 'Monday' THEN 'Tuesday' WHEN 'Tuesday' THEN 'Tuesday'
                     WHEN 'Wednesday' THEN 'Wednesday' WHEN 'Thursday' THEN 'Thursday' WHEN 'Friday' THEN 'Friday'
                     WHEN 'Saturday' THEN 'Saturday' END
            WHEN shipping.delay = 1 THEN
                CASE openings[1].value."day" WHEN 'Monday' THEN 'Tuesday' WHEN 'Tuesday' THEN 'Wednesday'
                     WHEN 'Wednesday' THEN 'Thursday' WHEN 'Thursday' THEN 'Friday' WHEN 'Friday' THEN 'Tuesday'
                     WHEN 'Saturday' THEN 'Tuesday' END
       END AS service_day,
       closing.reason AS closing_reason, closing."from" AS closing_from, closing."to" AS closing_to
FROM pickup_points
