SELECT id_apto, link, precio, cant_h, coord.x AS lat, coord.y AS lon, hab_disponibles, id_arrendador,
  CASE WHEN id_apto IS NULL THEN 'null_key'
       WHEN count(*) OVER (PARTITION BY id_apto) > 1 THEN 'duplicate_key'
       WHEN id_apto NOT BETWEEN -2147483648 AND 2147483647
            OR coalesce(id_arrendador NOT BETWEEN -2147483648 AND 2147483647, false) THEN 'id_out_of_range'
       WHEN coalesce(length(link) > 150, false) THEN 'link_too_long' END AS reason
FROM listings
