-- The ride rollup of everything that has arrived.
SELECT day, city_id, rides, cost, bonus, ride_minutes FROM ride_days
