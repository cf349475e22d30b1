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
vacant AS (SELECT * FROM located WHERE hab_disponibles > 0)
SELECT s.nombre, CAST(count(v.id_apto) AS BIGINT) AS aptos_cerca
FROM sites s LEFT JOIN vacant v ON round((2 * 6371000.0 * atan2(sqrt(least(1.0, pow(sin((radians(s.lat) - radians(v.lat)) / 2), 2) + cos(radians(v.lat)) * cos(radians(s.lat)) * pow(sin((radians(s.lon) - radians(v.lon)) / 2), 2))), sqrt(1 - least(1.0, pow(sin((radians(s.lat) - radians(v.lat)) / 2), 2) + cos(radians(v.lat)) * cos(radians(s.lat)) * pow(sin((radians(s.lon) - radians(v.lon)) / 2), 2)))))) <= 2000
GROUP BY s.nombre
