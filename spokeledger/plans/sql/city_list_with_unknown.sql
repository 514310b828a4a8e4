-- The listed cities and the Unknown city.
SELECT * FROM cities
UNION
SELECT 0, 'Unknown', '', NULL, '', 0, 0, NULL, '00:00', '00:24', NULL, '{"max_speed_limit":0}', 1
