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
placed AS (
  SELECT row_number() OVER () AS n, id_apto, nearest_university AS nombre, cant_h, coalesce(hab_disponibles, 0) AS stored
  FROM enriched WHERE nearest_university IS NOT NULL
),
valid AS (
  SELECT u.seq, u.id_apto, u.hab_disponibles, u.sent_at
  FROM room_updates u
  WHERE EXISTS (SELECT 1 FROM listings l WHERE l.id_apto = u.id_apto AND u.hab_disponibles BETWEEN 0 AND l.cant_h)
    AND u.id_apto IN (SELECT id_apto FROM placed)
),
months AS (
  SELECT unnest(generate_series(date_trunc('month', min(sent_at)), date_trunc('month', max(sent_at)), INTERVAL 1 MONTH)) AS month
  FROM valid
),
moments AS (
  SELECT n, id_apto, nombre, stored, month AS moment FROM placed CROSS JOIN months
  UNION
  SELECT n, id_apto, nombre, stored, sent_at FROM placed JOIN valid USING (id_apto)
),
states AS (
  SELECT m.n, m.nombre, m.moment, coalesce(arg_max(v.hab_disponibles, v.seq), m.stored) AS free
  FROM moments m LEFT JOIN valid v ON v.id_apto = m.id_apto AND v.sent_at <= m.moment
  GROUP BY m.n, m.nombre, m.moment, m.stored
),
lasting AS (
  SELECT nombre, date_trunc('month', moment) AS month, free,
         epoch(coalesce(lead(moment) OVER (PARTITION BY n ORDER BY moment), date_trunc('month', moment) + INTERVAL 1 MONTH)) - epoch(moment) AS seconds
  FROM states
),
free AS (
  SELECT nombre, month, sum(free * seconds) / (epoch(month + INTERVAL 1 MONTH) - epoch(month)) AS free_rooms
  FROM lasting GROUP BY nombre, month
),
sizes AS (
  SELECT nombre, CAST(sum(cant_h) AS BIGINT) AS rooms FROM placed GROUP BY nombre
)
SELECT nombre, CAST(month AS DATE) AS month, rooms, free_rooms, CASE WHEN rooms <> 0 THEN free_rooms / rooms END AS vacancy_rate
FROM free JOIN sizes USING (nombre)
