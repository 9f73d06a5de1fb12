-- Text read as a boolean.
CASE lower($arg) WHEN 'true' THEN true WHEN 'false' THEN false END
