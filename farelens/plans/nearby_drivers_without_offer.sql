-- Drivers within a booking's broadcast radius when it was first offered, by checking every position.
WITH area AS (
    SELECT a.booking_id, a.latitude, a.longitude, a.radius_km, min(o.created_at) AS first_broadcast_at
    FROM dispatch_bookingarea a JOIN dispatch_broadcastbooking o ON o.booking_id = a.booking_id
    WHERE a.latitude IS NOT NULL AND a.longitude IS NOT NULL AND a.radius_km IS NOT NULL
    GROUP BY ALL
),
seen AS (
    SELECT id, driver_id, latitude, longitude, located_at + INTERVAL 330 MINUTE AS located_at
    FROM dispatch_driverlocation WHERE latitude IS NOT NULL AND longitude IS NOT NULL
),
position AS (
    SELECT a.booking_id, a.radius_km, s.driver_id,
           2 * 6371 * asin(sqrt(least(1, sin(radians(s.latitude - a.latitude) / 2) ** 2
               + cos(radians(a.latitude)) * cos(radians(s.latitude)) * sin(radians(s.longitude - a.longitude) / 2) ** 2))) AS km
    FROM area a JOIN seen s ON s.located_at BETWEEN a.first_broadcast_at - INTERVAL 15 MINUTE AND a.first_broadcast_at
    QUALIFY row_number() OVER (PARTITION BY a.booking_id, s.driver_id ORDER BY s.located_at DESC, s.id DESC) = 1
),
near AS (
    SELECT p.*, NOT EXISTS (SELECT 1 FROM dispatch_broadcastbooking o
                            WHERE o.booking_id = p.booking_id AND o.driver_id = p.driver_id) AS missed
    FROM position p WHERE km <= radius_km
)
SELECT a.booking_id, a.first_broadcast_at, count(n.driver_id) AS drivers_in_range,
       count(*) FILTER (WHERE n.missed) AS without_offer, min(n.km) FILTER (WHERE n.missed) AS nearest_without_offer_km
FROM area a LEFT JOIN near n ON n.booking_id = a.booking_id
GROUP BY a.booking_id, a.first_broadcast_at
