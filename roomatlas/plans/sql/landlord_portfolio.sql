WITH landlords AS (
  SELECT cc, CASE WHEN regexp_matches(cc, '^[0-9]+$') THEN TRY_CAST(cc AS BIGINT) END AS owner
  FROM app_users WHERE lower(rtrim(rol)) = 'arrendador'
)
SELECT o.cc, l.id_apto, l.precio, l.cant_h, l.hab_disponibles, l.link
FROM listings l JOIN landlords o ON l.id_arrendador = o.owner
WHERE l.coord.x IS NOT NULL AND l.coord.y IS NOT NULL
