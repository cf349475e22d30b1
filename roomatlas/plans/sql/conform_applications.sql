SELECT id_apto, cc_postulado, CASE WHEN regexp_matches(fecha, '^(\d{4}-\d{1,2}-\d{1,2})(?:T\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?)?$') THEN CAST(try_strptime(regexp_extract(fecha, '^(\d{4}-\d{1,2}-\d{1,2})(?:T\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?)?$', 1), '%Y-%m-%d') AS DATE) END AS fecha, ocupacion, interes, estado,
  CASE WHEN id_apto IS NULL OR id_apto NOT BETWEEN -2147483648 AND 2147483647 THEN 'id_out_of_range'
       WHEN fecha IS NOT NULL AND CASE WHEN regexp_matches(fecha, '^(\d{4}-\d{1,2}-\d{1,2})(?:T\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?)?$') THEN CAST(try_strptime(regexp_extract(fecha, '^(\d{4}-\d{1,2}-\d{1,2})(?:T\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?)?$', 1), '%Y-%m-%d') AS DATE) END IS NULL THEN 'bad_date'
       WHEN coalesce(length(cc_postulado) > 10, false) THEN 'cc_too_long'
       WHEN coalesce(length(ocupacion) > 50, false) OR coalesce(length(interes) > 20, false)
            OR coalesce(length(estado) > 20, false) THEN 'text_too_long' END AS reason
FROM applications
