WITH batch AS (SELECT seq, cedula AS cc, nombre, email, celular FROM form_submissions),
keyed AS (SELECT *, lower(rtrim(cc)) AS k FROM batch),
firsts AS (SELECT k, min(seq) AS seq FROM keyed GROUP BY k),
accepted AS (
  SELECT cc, nombre, email, celular, 'postulado' AS rol FROM keyed JOIN firsts USING (k, seq)
  WHERE cc IS NOT NULL AND cc <> '' AND length(cc) <= 10 AND k NOT IN (SELECT lower(rtrim(cc)) FROM app_users)
)
SELECT cc, nombre, email, celular, rol FROM app_users
UNION ALL SELECT * FROM accepted
