-- Display forms of each user's name; a letter is upper-cased when it starts the
-- text or follows a character that is neither a letter nor a digit.
WITH users AS (
    SELECT DISTINCT ON (_id) _id, firstname, lastname FROM app_accounts
),
capitalized AS (
    SELECT _id, lastname,
           CASE WHEN firstname IS NOT NULL THEN array_to_string(list_transform(range(1, length(firstname) + 1),
               lambda k: CASE WHEN k = 1 OR NOT regexp_matches(substr(firstname, k - 1, 1), '^[\p{L}\p{N}]$')
                         THEN upper(substr(firstname, k, 1)) ELSE lower(substr(firstname, k, 1)) END), '') END AS first_cap,
           CASE WHEN lastname IS NOT NULL THEN array_to_string(list_transform(range(1, length(lastname) + 1),
               lambda k: CASE WHEN k = 1 OR NOT regexp_matches(substr(lastname, k - 1, 1), '^[\p{L}\p{N}]$')
                         THEN upper(substr(lastname, k, 1)) ELSE lower(substr(lastname, k, 1)) END), '') END AS last_cap
    FROM users
)
SELECT _id AS user_id,
       upper(lastname) || ' ' || first_cap AS name_upper,
       first_cap || ' ' || last_cap AS full_name,
       first_cap || ' ' || substr(last_cap, 1, 1) AS short_name
FROM capitalized
