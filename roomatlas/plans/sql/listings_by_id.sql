SELECT id_apto, link, precio, cant_h, coord.x AS lat, coord.y AS lon, hab_disponibles, id_arrendador FROM listings WHERE id_apto IN (SELECT id_apto FROM form_submissions)
