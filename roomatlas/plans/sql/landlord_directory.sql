SELECT CAST(row_number() OVER (ORDER BY cc) - 1 AS BIGINT) AS ordinal, cc, nombre, email, celular, rol
FROM app_users WHERE lower(rtrim(rol)) = 'arrendador'
