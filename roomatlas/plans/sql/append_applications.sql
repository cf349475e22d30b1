SELECT id_apto, cc_postulado, fecha, ocupacion, interes, estado FROM applications
UNION ALL
SELECT id_apto, cedula, '2026-01-01', ocupacion, interes, 'pendiente' FROM form_submissions
