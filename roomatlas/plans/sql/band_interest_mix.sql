WITH located AS (
  SELECT id_apto, link, precio, cant_h, coord.x AS lat, coord.y AS lon, hab_disponibles, id_arrendador
  FROM listings
  WHERE coord.x IS NOT NULL AND coord.y IS NOT NULL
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
banded AS (
  SELECT located.*, CASE WHEN precio < q1 THEN 'economico'
                         WHEN precio > q1 AND precio < q3 THEN 'medio'
                         ELSE 'costoso' END AS rango_precio
  FROM located, quartiles
)
SELECT b.rango_precio, a.interes, count(*) AS count
FROM applications a JOIN banded b USING (id_apto) GROUP BY 1, 2
