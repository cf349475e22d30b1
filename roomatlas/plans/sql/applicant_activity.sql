SELECT cc_postulado, count(*) AS applications, count(DISTINCT id_apto) AS listings,
       min(CASE WHEN regexp_matches(fecha, '^(\d{4}-\d{1,2}-\d{1,2})(?:T\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?)?$') THEN CAST(try_strptime(regexp_extract(fecha, '^(\d{4}-\d{1,2}-\d{1,2})(?:T\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?)?$', 1), '%Y-%m-%d') AS DATE) END) AS first_day, max(CASE WHEN regexp_matches(fecha, '^(\d{4}-\d{1,2}-\d{1,2})(?:T\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?)?$') THEN CAST(try_strptime(regexp_extract(fecha, '^(\d{4}-\d{1,2}-\d{1,2})(?:T\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?)?$', 1), '%Y-%m-%d') AS DATE) END) AS last_day
FROM applications WHERE cc_postulado IS NOT NULL GROUP BY cc_postulado
