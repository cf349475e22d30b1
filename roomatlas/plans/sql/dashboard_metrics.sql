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
WHERE coalesce(a.apps, 0) > 0),
prices AS (SELECT precio FROM located WHERE precio IS NOT NULL),
total AS (SELECT count(*) AS n FROM prices),
hist AS (SELECT precio, count(*) AS w FROM prices GROUP BY precio),
cum AS (SELECT precio, sum(w) OVER (ORDER BY precio ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c FROM hist),
quartiles AS (
  SELECT min(CASE WHEN c >= 0.25 * n THEN precio END) AS q1,
         min(CASE WHEN c >= 0.5 * n THEN precio END) AS median,
         min(CASE WHEN c >= 0.75 * n THEN precio END) AS q3
  FROM cum, total
),
banded AS (
  SELECT located.*, CASE WHEN precio < q1 THEN 'economico'
                         WHEN precio > q1 AND precio < q3 THEN 'medio'
                         ELSE 'costoso' END AS rango_precio
  FROM located, quartiles
),
band_rooms AS (SELECT rango_precio, round(avg(cant_h), 1) AS rooms FROM banded GROUP BY 1),
band_apps AS (SELECT rango_precio, sum(p.n) AS apps FROM banded b JOIN per_listing p USING (id_apto) GROUP BY 1),
band_report AS (
  SELECT rango_precio, CAST(apps AS BIGINT) AS num_postulaciones_X_precio, rooms AS promedio_habitacion_X_rango_precio
  FROM band_rooms JOIN band_apps USING (rango_precio) WHERE apps > 0
),
vacant AS (SELECT * FROM located WHERE hab_disponibles > 0),
radius AS (
  SELECT s.nombre, CAST(count(v.id_apto) AS BIGINT) AS aptos_cerca
  FROM sites s LEFT JOIN vacant v ON round((2 * 6371000.0 * atan2(sqrt(least(1.0, pow(sin((radians(s.lat) - radians(v.lat)) / 2), 2) + cos(radians(v.lat)) * cos(radians(s.lat)) * pow(sin((radians(s.lon) - radians(v.lon)) / 2), 2))), sqrt(1 - least(1.0, pow(sin((radians(s.lat) - radians(v.lat)) / 2), 2) + cos(radians(v.lat)) * cos(radians(s.lat)) * pow(sin((radians(s.lon) - radians(v.lon)) / 2), 2)))))) <= 2000
  GROUP BY s.nombre
),
occ AS (SELECT ocupacion, count(*) AS count FROM applications GROUP BY ocupacion)
SELECT
  (SELECT count(*) FROM listings) AS num_aptos,
  (SELECT count(*) FROM applications) AS num_postu,
  (SELECT count(*) FROM listings WHERE hab_disponibles > 2) AS aptos_over_2_hab_dispo,
  (SELECT count(*) FROM app_users WHERE lower(rtrim(rol)) = 'arrendador') AS arrendadores,
  (SELECT map_from_entries(list({'k': nombre, 'v': aptos_cerca})) FROM radius) AS aptos_cerca,
  (SELECT round(avg(avg_precio_apto), 1) FROM report) AS promedio_apto,
  (SELECT {'nombre': nombre, 'Minimo_Precio_Apto': avg_precio_apto} FROM report WHERE avg_precio_apto IS NOT NULL
   ORDER BY avg_precio_apto, nombre LIMIT 1) AS universidad_barata,
  (SELECT {'nombre': nombre, 'Minimo_Precio_Apto': avg_precio_apto} FROM report WHERE avg_precio_apto IS NOT NULL
   ORDER BY avg_precio_apto DESC, nombre LIMIT 1) AS universidad_cara,
  (SELECT CAST(sum(count) AS BIGINT) FROM occ WHERE lower(rtrim(ocupacion)) = 'estudiante') AS post_student,
  (SELECT CAST(sum(count) AS BIGINT) FROM occ WHERE lower(rtrim(ocupacion)) = 'docente') AS post_profe,
  (SELECT num_postulaciones_X_precio FROM band_report WHERE rango_precio = 'economico') AS postu_barato,
  (SELECT num_postulaciones_X_precio FROM band_report WHERE rango_precio = 'medio') AS postu_medio,
  (SELECT num_postulaciones_X_precio FROM band_report WHERE rango_precio = 'costoso') AS postu_caro,
  (SELECT promedio_habitacion_X_rango_precio FROM band_report WHERE rango_precio = 'economico') AS habitacion_barato,
  (SELECT promedio_habitacion_X_rango_precio FROM band_report WHERE rango_precio = 'medio') AS habitacion_medio,
  (SELECT promedio_habitacion_X_rango_precio FROM band_report WHERE rango_precio = 'costoso') AS habitacion_caro
