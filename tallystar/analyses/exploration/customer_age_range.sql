-- The oldest and youngest customers as of 2025-07-01.
SELECT min(birthdate) AS oldest_birthdate,
       (2025 - year(oldest_birthdate))::INT AS oldest_age,
       max(birthdate) AS youngest_birthdate,
       (2025 - year(youngest_birthdate))::INT AS youngest_age
FROM dim_customers
