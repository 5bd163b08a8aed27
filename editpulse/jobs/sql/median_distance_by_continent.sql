SELECT month,
    median(km_to_university) FILTER (edit_continent = 'Africa') AS africa,
    median(km_to_university) FILTER (edit_continent = 'Asia') AS asia,
    median(km_to_university) FILTER (edit_continent = 'Europe') AS europe
FROM {{placed_edits}}
GROUP BY ALL
