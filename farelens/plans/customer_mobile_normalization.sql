-- Normalised customer mobiles and test-number flags.
WITH m AS (
    SELECT id, customer_mobile AS raw_mobile,
           nullif(regexp_replace(regexp_replace(customer_mobile, '[^0-9]', '', 'g'), '^0+', ''), '') AS mobile
    FROM app_booking
)
SELECT id, raw_mobile, mobile,
       coalesce(mobile IN ('5550000001', '5550000002', '5550000003', '5550000004'), false) AS is_test,
       coalesce(raw_mobile = mobile, false) AS raw_clean
FROM m
