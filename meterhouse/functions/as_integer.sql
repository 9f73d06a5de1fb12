-- Text read as an integer.
CASE WHEN regexp_full_match(stripped{$arg}, '[+-]?[0-9]+') THEN try_cast(stripped{$arg} AS BIGINT) END
