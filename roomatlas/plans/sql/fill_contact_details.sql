WITH contact AS (
  SELECT k, arg_min(nombre, cc) AS nombre, arg_min(email, cc) AS email, arg_min(celular, cc) AS celular
  FROM (SELECT lower(rtrim(cc)) AS k, cc, coalesce(nombre, '') AS nombre, coalesce(email, '') AS email,
               coalesce(celular, '') AS celular FROM app_users) GROUP BY k
)
SELECT f.seq, f.cedula, coalesce(c.nombre, '') AS nombre, coalesce(c.email, '') AS email, coalesce(c.celular, '') AS celular
FROM form_submissions f LEFT JOIN contact c ON lower(rtrim(f.cedula)) = c.k
