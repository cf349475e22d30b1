SELECT cc, rol, CASE WHEN trim(rol, ' ' || chr(9) || chr(13) || chr(10)) = 'arrendador' THEN 'landlord'
                         WHEN trim(rol, ' ' || chr(9) || chr(13) || chr(10)) = 'admin' THEN 'admin' ELSE 'other' END AS role_class
FROM app_users
