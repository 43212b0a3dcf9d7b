-- Movements whose entry date is more than 7 days before that of earlier-loaded movements.
WITH h AS (SELECT movement_id, entry_date,
                  max(entry_date) OVER (ORDER BY movement_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water
           FROM mb51)
SELECT movement_id, entry_date, high_water, CAST(date_diff('day', entry_date, high_water) AS INTEGER) AS days_late
FROM h WHERE entry_date IS NOT NULL AND date_diff('day', entry_date, high_water) > 7
