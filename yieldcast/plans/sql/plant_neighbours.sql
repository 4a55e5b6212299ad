-- Compares all pairs, which is only meant for test-sized registers.
WITH located AS (
    SELECT plant_id, radians(lat) AS phi, radians(lon) AS theta FROM plants
    WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
), distances AS (
    SELECT a.plant_id, b.plant_id AS neighbour_id,
           round(2 * 6371000 * asin(least(1, sqrt(pow(sin((b.phi - a.phi) / 2), 2)
               + cos(a.phi) * cos(b.phi) * pow(sin((b.theta - a.theta) / 2), 2)))))::BIGINT AS distance_m
    FROM located a JOIN located b ON a.plant_id <> b.plant_id
)
SELECT plant_id,
       (row_number() OVER (PARTITION BY plant_id ORDER BY distance_m, neighbour_id) - 1)::INT AS neighbour_no,
       neighbour_id, distance_m
FROM distances QUALIFY neighbour_no < 3
