-- Reservation coverage rows (shared by reports).
SELECT * FROM {{reservation_coverage}} x
