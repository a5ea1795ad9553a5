-- Silver rows with their incident month.
WITH {silver}, {dated}
SELECT * EXCLUDE (incident_date), strftime(incident_date, '%Y-%m') AS month FROM dated
