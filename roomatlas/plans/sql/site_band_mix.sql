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
per_listing AS (SELECT id_apto, count(*) AS n FROM applications GROUP BY id_apto)
SELECT e.nearest_university AS nombre,
       CASE WHEN e.precio < q1 THEN 'economico' WHEN e.precio > q1 AND e.precio < q3 THEN 'medio' ELSE 'costoso' END AS rango_precio,
       count(*) AS num_aptos, CAST(coalesce(sum(p.n), 0) AS BIGINT) AS num_postulaciones,
       round(avg(e.precio), 1) AS avg_precio_apto
FROM enriched e CROSS JOIN quartiles LEFT JOIN per_listing p USING (id_apto)
WHERE e.nearest_university IS NOT NULL
GROUP BY 1, 2
