SELECT cc, nombre, email, celular, rol FROM app_users
WHERE lower(rtrim(cc)) NOT IN (SELECT lower(rtrim(ref)) FROM removals WHERE entity = 'usuario')
