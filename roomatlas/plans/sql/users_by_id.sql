SELECT cc, nombre, email, celular, rol FROM app_users
WHERE lower(rtrim(cc)) IN (SELECT lower(rtrim(cedula)) FROM form_submissions WHERE cedula IS NOT NULL)
