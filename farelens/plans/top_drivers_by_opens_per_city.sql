-- Per city the five drivers who opened the most bookings.
WITH opens AS (
    SELECT b.city_id, e.driver_id, count(DISTINCT e.booking_id) AS bookings_opened
    FROM booking_impression e JOIN app_booking b ON b.booking_id = e.booking_id
    WHERE e.event_name = 'booking_details_open' AND e.driver_id IS NOT NULL GROUP BY 1, 2
)
SELECT city_id, rank, driver_id, bookings_opened FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY city_id ORDER BY bookings_opened DESC, driver_id) AS INTEGER) AS rank
    FROM opens) WHERE rank <= 5
