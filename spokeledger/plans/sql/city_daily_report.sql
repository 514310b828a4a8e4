-- The whole report on the run day.
-- uses city_report_history
SELECT * FROM city_report_history WHERE day = DATE '2024-03-31'
