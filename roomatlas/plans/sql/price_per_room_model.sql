WITH located AS (
  SELECT id_apto, link, precio, cant_h, coord.x AS lat, coord.y AS lon, hab_disponibles, id_arrendador
  FROM listings
  WHERE coord.x IS NOT NULL AND coord.y IS NOT NULL
)
SELECT CASE WHEN var_pop(cant_h) > 0 THEN avg(precio) - covar_pop(cant_h, precio) / var_pop(cant_h) * avg(cant_h)
            ELSE avg(precio) END AS intercept,
       CASE WHEN var_pop(cant_h) > 0 THEN covar_pop(cant_h, precio) / var_pop(cant_h) END AS slope,
       count(*) AS n,
       CASE WHEN var_pop(cant_h) > 0 AND var_pop(precio) > 0
            THEN pow(covar_pop(cant_h, precio), 2) / (var_pop(cant_h) * var_pop(precio)) END AS r2
FROM located WHERE precio IS NOT NULL AND cant_h IS NOT NULL
