SELECT cc, nombre, email, celular, rol,
  CASE WHEN cc IS NULL THEN 'null_key'
       WHEN count(*) OVER (PARTITION BY cc) > 1 THEN 'duplicate_key'
       WHEN length(cc) > 10 THEN 'cc_too_long'
       WHEN coalesce(length(nombre) > 50, false) OR coalesce(length(email) > 50, false)
            OR coalesce(length(celular) > 10, false) OR coalesce(length(rol) > 10, false) THEN 'text_too_long' END AS reason
FROM app_users
