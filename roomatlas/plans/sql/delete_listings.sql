SELECT * FROM listings WHERE id_apto NOT IN (
  SELECT TRY_CAST(regexp_extract(ref, '^\s*([+-]?\d+)\s*$', 1) AS BIGINT) AS id FROM removals
  WHERE entity = 'apto' AND regexp_matches(ref, '^\s*([+-]?\d+)\s*$'))
