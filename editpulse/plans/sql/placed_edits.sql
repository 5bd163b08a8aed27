-- Each edit once for every country that contains it.
WITH points AS {{edits}}
SELECT * FROM points JOIN {{countries_of_points}} USING (lon, lat)
