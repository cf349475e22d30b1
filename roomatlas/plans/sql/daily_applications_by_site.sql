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
)
SELECT nombre, day, count(*) AS count FROM (
  SELECT e.nearest_university AS nombre, CASE WHEN regexp_matches(a.fecha, '^(\d{4}-\d{1,2}-\d{1,2})(?:T\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?)?$') THEN CAST(try_strptime(regexp_extract(a.fecha, '^(\d{4}-\d{1,2}-\d{1,2})(?:T\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?)?$', 1), '%Y-%m-%d') AS DATE) END AS day
  FROM applications a JOIN enriched e USING (id_apto) WHERE e.nearest_university IS NOT NULL)
WHERE day IS NOT NULL GROUP BY 1, 2
