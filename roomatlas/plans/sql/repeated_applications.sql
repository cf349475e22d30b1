SELECT id_apto, cc_postulado, fecha, ocupacion, interes, estado, count(*) AS copies
FROM applications GROUP BY ALL HAVING count(*) >= 2
