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
SELECT nombre, CAST(rank AS INTEGER) AS rank, id_apto, precio, cant_h, hab_disponibles, distance_km, link, lat, lon FROM (
  SELECT *, row_number() OVER (PARTITION BY nombre ORDER BY distance_km, id_apto) AS rank FROM (
    SELECT v.*, round(d / 1000, 2) AS distance_km FROM (
      SELECT *, (2 * 6371000.0 * atan2(sqrt(least(1.0, pow(sin((radians(slat) - radians(v.lat)) / 2), 2) + cos(radians(v.lat)) * cos(radians(slat)) * pow(sin((radians(slon) - radians(v.lon)) / 2), 2))), sqrt(1 - least(1.0, pow(sin((radians(slat) - radians(v.lat)) / 2), 2) + cos(radians(v.lat)) * cos(radians(slat)) * pow(sin((radians(slon) - radians(v.lon)) / 2), 2))))) AS d FROM vacant v CROSS JOIN (SELECT nombre, lat AS slat, lon AS slon FROM sites) s0
    ) v WHERE d <= 2000))
WHERE rank <= 100
