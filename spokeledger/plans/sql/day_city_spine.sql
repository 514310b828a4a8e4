-- Every day of the calendar for every city and name.
SELECT day, city_id, city_name FROM report_days JOIN city_labels USING (city_id)
