SELECT CASE WHEN co2_value >= 700 THEN 'office-activity' ELSE 'office-no-activity' END AS topic,
       CASE WHEN co2_value >= 700 THEN '1.0' ELSE '0.0' END AS value
FROM {scorable} WHERE reason IS NULL
