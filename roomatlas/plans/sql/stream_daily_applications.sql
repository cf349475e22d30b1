SELECT day, ocupacion, count(*) AS count FROM (SELECT CASE WHEN regexp_matches(fecha, '^(\d{4}-\d{1,2}-\d{1,2})(?:T\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?)?$') THEN CAST(try_strptime(regexp_extract(fecha, '^(\d{4}-\d{1,2}-\d{1,2})(?:T\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?)?$', 1), '%Y-%m-%d') AS DATE) END AS day, ocupacion FROM applications)
WHERE day IS NOT NULL GROUP BY 1, 2
