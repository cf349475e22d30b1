SELECT id_apto, cc_postulado, fecha, ocupacion, interes, estado, reason FROM (
  SELECT a.*, CASE WHEN NOT known_listing AND NOT known_user THEN 'both'
                   WHEN NOT known_listing THEN 'unknown_listing'
                   WHEN NOT known_user THEN 'unknown_applicant' END AS reason
  FROM (SELECT *, id_apto IN (SELECT id_apto FROM listings) AS known_listing,
               coalesce(lower(rtrim(cc_postulado)) IN (SELECT lower(rtrim(cc)) FROM app_users), false) AS known_user
        FROM applications) a)
WHERE reason IS NOT NULL
