WITH located AS (
  SELECT id_apto, link, precio, cant_h, coord.x AS lat, coord.y AS lon, hab_disponibles, id_arrendador
  FROM listings
  WHERE coord.x IS NOT NULL AND coord.y IS NOT NULL
),
vacant AS (SELECT * FROM located WHERE hab_disponibles > 0)
SELECT CAST(rank AS INTEGER) AS rank, id_apto, precio, cant_h, hab_disponibles, distance_km, link, lat, lon FROM (
  SELECT *, row_number() OVER (ORDER BY distance_km, id_apto) AS rank FROM (
    SELECT *, round(d / 1000, 2) AS distance_km FROM (
      SELECT v.*, (2 * 6371000.0 * atan2(sqrt(least(1.0, pow(sin((radians(3.37512846203917) - radians(v.lat)) / 2), 2) + cos(radians(v.lat)) * cos(radians(3.37512846203917)) * pow(sin((radians(-76.53188214307652) - radians(v.lon)) / 2), 2))), sqrt(1 - least(1.0, pow(sin((radians(3.37512846203917) - radians(v.lat)) / 2), 2) + cos(radians(v.lat)) * cos(radians(3.37512846203917)) * pow(sin((radians(-76.53188214307652) - radians(v.lon)) / 2), 2))))) AS d FROM vacant v)
    WHERE d <= 2000))
WHERE rank <= 100
