SELECT a.id_apto, u.nombre, u.email, u.celular, a.cc_postulado, CASE WHEN regexp_matches(a.fecha, '^(\d{4}-\d{1,2}-\d{1,2})(?:T\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?)?$') THEN CAST(try_strptime(regexp_extract(a.fecha, '^(\d{4}-\d{1,2}-\d{1,2})(?:T\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?)?$', 1), '%Y-%m-%d') AS DATE) END AS fecha, a.ocupacion, a.interes, a.estado
FROM applications a JOIN app_users u ON lower(rtrim(a.cc_postulado)) = lower(rtrim(u.cc))
