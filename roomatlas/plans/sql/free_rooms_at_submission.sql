WITH valid AS (
  SELECT u.seq, u.id_apto, u.hab_disponibles, u.sent_at
  FROM room_updates u
  WHERE EXISTS (SELECT 1 FROM listings l WHERE l.id_apto = u.id_apto AND u.hab_disponibles BETWEEN 0 AND l.cant_h)
), forms AS (
  SELECT row_number() OVER () AS n, * FROM form_submissions
), latest AS (
  SELECT f.n, arg_max(v.hab_disponibles, v.seq) AS rooms
  FROM forms f JOIN valid v ON v.id_apto = f.id_apto AND v.sent_at <= f.submitted_at
  GROUP BY f.n
), answered AS (
  SELECT f.seq, f.id_apto, f.submitted_at, coalesce(latest.rooms, l.hab_disponibles) AS free_rooms
  FROM forms f LEFT JOIN latest USING (n) LEFT JOIN listings l ON l.id_apto = f.id_apto
)
SELECT seq, id_apto, submitted_at, free_rooms, free_rooms > 0 AS had_room FROM answered
