SELECT ocupacion, count(*) AS count FROM applications GROUP BY ocupacion
