WITH landlords AS (
  SELECT cc, CASE WHEN regexp_matches(cc, '^[0-9]+$') THEN TRY_CAST(cc AS BIGINT) END AS owner
  FROM app_users WHERE lower(rtrim(rol)) = 'arrendador'
)
SELECT o.cc, l.id_apto, l.link, l.precio, l.cant_h, l.coord.x AS lat, l.coord.y AS lon, l.hab_disponibles, l.id_arrendador
FROM listings l JOIN landlords o ON l.id_arrendador = o.owner
