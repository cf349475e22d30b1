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
SELECT nombre, CAST(floor(d / 500) * 500 AS INTEGER) AS ring_start_m, count(*) AS num_aptos,
       avg(precio) AS avg_precio,
       avg(CASE WHEN precio IS NOT NULL AND cant_h > 0 THEN precio / cant_h END) AS avg_precio_por_habitacion
FROM (SELECT s.nombre, l.precio, l.cant_h, (2 * 6371000.0 * atan2(sqrt(least(1.0, pow(sin((radians(s.lat) - radians(l.lat)) / 2), 2) + cos(radians(l.lat)) * cos(radians(s.lat)) * pow(sin((radians(s.lon) - radians(l.lon)) / 2), 2))), sqrt(1 - least(1.0, pow(sin((radians(s.lat) - radians(l.lat)) / 2), 2) + cos(radians(l.lat)) * cos(radians(s.lat)) * pow(sin((radians(s.lon) - radians(l.lon)) / 2), 2))))) AS d
      FROM located l CROSS JOIN sites s)
WHERE d < 3000
GROUP BY 1, 2
