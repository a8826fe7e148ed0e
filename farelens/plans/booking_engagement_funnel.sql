-- Per booking: offers, offered drivers and engaged drivers.
WITH docs AS (SELECT DISTINCT ON (_id) * FROM booking_impression),
pairs AS (SELECT DISTINCT booking_id, driver_id, event_name FROM docs WHERE driver_id IS NOT NULL)
SELECT b.booking_id,
       (SELECT count(*) FROM dispatch_broadcastbooking o WHERE o.booking_id = b.id) AS offers,
       (SELECT count(DISTINCT o.driver_id) FROM dispatch_broadcastbooking o WHERE o.booking_id = b.id) AS offered_drivers,
       (SELECT count(DISTINCT p.driver_id) FROM pairs p WHERE p.booking_id = b.booking_id AND p.event_name = 'booking_impression') AS drivers_seen,
       (SELECT count(DISTINCT p.driver_id) FROM pairs p WHERE p.booking_id = b.booking_id AND p.event_name = 'booking_details_open') AS drivers_opened,
       (SELECT count(DISTINCT p.driver_id) FROM pairs p WHERE p.booking_id = b.booking_id AND p.event_name = 'booking_accept_click') AS drivers_accept_click,
       (SELECT count(DISTINCT o.driver_id) FROM dispatch_broadcastbooking o
         WHERE o.booking_id = b.id AND o.driver_id IN (SELECT p.driver_id FROM pairs p WHERE p.booking_id = b.booking_id)) AS offered_drivers_engaged
FROM app_booking b
