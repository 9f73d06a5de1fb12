-- Text read as a finite number.
CASE
    WHEN regexp_full_match(stripped{$arg}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(try_cast(stripped{$arg} AS DOUBLE))
    THEN try_cast(stripped{$arg} AS DOUBLE)
END
