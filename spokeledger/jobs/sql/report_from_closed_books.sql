-- Books closed from the same rows give the report that reads all history.
-- uses city_daily_report
SELECT * FROM city_daily_report
