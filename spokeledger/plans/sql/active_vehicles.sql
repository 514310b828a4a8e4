-- Cities with more than ten active vehicles on the run day.
SELECT day, city_id, active_vehicles FROM active_fleets
