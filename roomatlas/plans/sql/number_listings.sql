SELECT id_apto, CAST(row_number() OVER (ORDER BY id_apto) - 1 AS BIGINT) AS ordinal FROM listings
