SELECT * FROM applications WHERE id_apto IN (SELECT id_apto FROM room_updates)
