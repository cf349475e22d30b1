WITH sites AS (
  SELECT DISTINCT nombre,
         CAST(regexp_extract(coord, '^POINT\(\s*([+-]?(?:\d+\.?\d*|\.\d+))\s+([+-]?(?:\d+\.?\d*|\.\d+))\s*\)$', 1) AS DOUBLE) AS lat,
         CAST(regexp_extract(coord, '^POINT\(\s*([+-]?(?:\d+\.?\d*|\.\d+))\s+([+-]?(?:\d+\.?\d*|\.\d+))\s*\)$', 2) AS DOUBLE) AS lon
  FROM campuses
  WHERE regexp_matches(coord, '^POINT\(\s*([+-]?(?:\d+\.?\d*|\.\d+))\s+([+-]?(?:\d+\.?\d*|\.\d+))\s*\)$')
),
located AS (
  SELECT id_apto, link, precio, cant_h, coord.x AS lat, coord.y AS lon, hab_disponibles, id_arrendador
  FROM listings
  WHERE coord.x IS NOT NULL AND coord.y IS NOT NULL
),
distances AS (
  SELECT l.*, s.nombre AS site, round((2 * 6371.0 * atan2(sqrt(least(1.0, pow(sin((radians(l.lat) - radians(s.lat)) / 2), 2) + cos(radians(s.lat)) * cos(radians(l.lat)) * pow(sin((radians(l.lon) - radians(s.lon)) / 2), 2))), sqrt(1 - least(1.0, pow(sin((radians(l.lat) - radians(s.lat)) / 2), 2) + cos(radians(s.lat)) * cos(radians(l.lat)) * pow(sin((radians(l.lon) - radians(s.lon)) / 2), 2))))), 2) AS km
  FROM located l LEFT JOIN sites s ON TRUE
),
enriched AS (
  SELECT id_apto, link, precio, cant_h, lat, lon, hab_disponibles, id_arrendador,
         site AS nearest_university, km AS dist_nearest_uni
  FROM (SELECT *, row_number() OVER (PARTITION BY id_apto ORDER BY km, site) AS rn FROM distances)
  WHERE rn = 1
),
per_listing AS (SELECT id_apto, count(*) AS n FROM applications GROUP BY id_apto),
measures AS (
  SELECT nearest_university AS nombre, round(avg(precio), 1) AS avg_precio_apto, count(*) AS num_aptos,
         round(avg(cant_h), 1) AS promedio_habitacion_X_universidad
  FROM enriched WHERE nearest_university IS NOT NULL GROUP BY 1
),
site_apps AS (
  SELECT e.nearest_university AS nombre, sum(p.n) AS apps
  FROM enriched e JOIN per_listing p USING (id_apto)
  WHERE e.nearest_university IS NOT NULL GROUP BY 1
),
report AS (SELECT s.nombre, 'POINT(' || CAST(CAST(s.lat AS FLOAT) AS VARCHAR) || ' ' || CAST(CAST(s.lon AS FLOAT) AS VARCHAR) || ')' AS coord, m.avg_precio_apto, CAST(m.num_aptos AS BIGINT) AS num_aptos,
       CAST(coalesce(a.apps, 0) AS BIGINT) AS num_postulaciones_X_universidad, m.promedio_habitacion_X_universidad
FROM sites s JOIN measures m USING (nombre) LEFT JOIN site_apps a USING (nombre)
WHERE coalesce(a.apps, 0) > 0)
SELECT replace(nombre, '_', ' ') AS nombre,
       format('{:,}', CAST(round(avg_precio_apto) AS BIGINT)) AS precio,
       format('{:,}', num_aptos) AS aptos,
       format('{:,}', num_postulaciones_X_universidad) AS postulaciones,
       CASE WHEN promedio_habitacion_X_universidad IS NOT NULL THEN printf('%.1f', promedio_habitacion_X_universidad) END AS habitaciones
FROM report
