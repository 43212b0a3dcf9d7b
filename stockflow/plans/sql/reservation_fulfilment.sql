-- Per reservation, required quantity against quantity issued by movements citing it.
WITH r AS (SELECT trim(reservation_id) AS reservation_id, count(*) AS lines, sum(required_quantity) AS required_quantity
           FROM (SELECT DISTINCT * FROM n_zmb25) GROUP BY 1),
i AS (SELECT trim(reservation_id) AS reservation_id, -sum(quantity) AS issued FROM n_mb51
      WHERE reservation_id IS NOT NULL AND rtrim(movement_type) IN (SELECT rtrim(movement_type) FROM movement_types WHERE is_used_in_reservations) GROUP BY 1)
SELECT r.reservation_id, r.lines, r.required_quantity, coalesce(i.issued, 0.0) AS issued_quantity,
       coalesce(i.issued, 0.0) / nullif(r.required_quantity, 0) AS fulfilment
FROM r LEFT JOIN i USING (reservation_id)
