WITH checked AS (
  SELECT r.seq, r.id_apto, r.hab_disponibles, l.cant_h, l.id_apto IS NOT NULL AS known
  FROM room_updates r LEFT JOIN listings l USING (id_apto)
),
latest AS (
  SELECT id_apto, arg_max(hab_disponibles, seq) AS new_value FROM checked
  WHERE known AND hab_disponibles IS NOT NULL AND cant_h IS NOT NULL AND hab_disponibles BETWEEN 0 AND cant_h
  GROUP BY id_apto
)
SELECT l.id_apto, l.link, l.precio, l.cant_h, l.coord, coalesce(t.new_value, l.hab_disponibles) AS hab_disponibles, l.id_arrendador
FROM listings l LEFT JOIN latest t USING (id_apto)
