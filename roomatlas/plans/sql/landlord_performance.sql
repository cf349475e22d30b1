WITH per_listing AS (SELECT id_apto, count(*) AS n FROM applications GROUP BY id_apto)
SELECT id_arrendador, count(*) AS listings,
       count(*) FILTER (WHERE coord.x IS NOT NULL AND coord.y IS NOT NULL) AS located,
       CAST(sum(cant_h) AS BIGINT) AS rooms, CAST(sum(hab_disponibles) AS BIGINT) AS free_rooms,
       CAST(coalesce(sum(p.n), 0) AS BIGINT) AS applications, avg(precio) AS avg_precio
FROM listings LEFT JOIN per_listing p USING (id_apto)
WHERE id_arrendador IS NOT NULL GROUP BY id_arrendador
