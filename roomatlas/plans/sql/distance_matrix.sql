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
)
SELECT s.nombre, l.id_apto, round((2 * 6371.0 * atan2(sqrt(least(1.0, pow(sin((radians(l.lat) - radians(s.lat)) / 2), 2) + cos(radians(s.lat)) * cos(radians(l.lat)) * pow(sin((radians(l.lon) - radians(s.lon)) / 2), 2))), sqrt(1 - least(1.0, pow(sin((radians(l.lat) - radians(s.lat)) / 2), 2) + cos(radians(s.lat)) * cos(radians(l.lat)) * pow(sin((radians(l.lon) - radians(s.lon)) / 2), 2))))), 2) AS distance_km
FROM located l CROSS JOIN sites s
