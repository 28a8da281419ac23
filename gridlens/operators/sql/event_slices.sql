SELECT *, CASE WHEN year = 2021 THEN 'event' ELSE 'baseline' END AS slice
FROM load WHERE month = 2 AND year IN (2019, 2020, 2021)
