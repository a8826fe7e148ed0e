-- Every optional fare change with amount, order and spacing.
WITH rows AS (
    SELECT id, booking_id, created_at, new_value, CASE WHEN new_value IS NULL THEN NULL WHEN regexp_extract(new_value, '^ *([+-]?[0-9]+)', 1) = '' THEN 0
             ELSE coalesce(try_cast(regexp_extract(new_value, '^ *([+-]?[0-9]+)', 1) AS BIGINT),
                           CASE WHEN starts_with(regexp_extract(new_value, '^ *([+-]?[0-9]+)', 1), '-') THEN -9223372036854775808 ELSE 9223372036854775807 END) END AS amount
    FROM app_bookingmodificationlog WHERE action = 'optional_fare'
)
SELECT id, booking_id, created_at, new_value, amount,
       CAST(row_number() OVER w AS INTEGER) AS ordinal,
       date_diff('microsecond', lag(created_at) OVER w, created_at) / 60000000.0 AS minutes_since_previous,
       CAST(CASE WHEN CAST(amount AS HUGEINT) - lag(amount) OVER w > 9223372036854775807 THEN 9223372036854775807
                 WHEN CAST(amount AS HUGEINT) - lag(amount) OVER w < -9223372036854775808 THEN -9223372036854775808
                 ELSE CAST(amount AS HUGEINT) - lag(amount) OVER w END AS BIGINT) AS amount_change
FROM rows WINDOW w AS (PARTITION BY booking_id ORDER BY created_at, id)
