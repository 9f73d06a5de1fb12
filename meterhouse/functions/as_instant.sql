-- Text read as an instant, given as its UTC clock time.
CASE
    WHEN stripped{$arg} NOT LIKE '0000%' AND regexp_full_match(
        stripped{$arg},
        '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?'
    )
    THEN try_cast(regexp_replace(stripped{$arg}, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
        - coalesce(try_cast(regexp_extract($arg, '\+(\d\d:\d\d)', 1) || ':00' AS INTERVAL), INTERVAL 0 SECOND)
        + coalesce(try_cast(regexp_extract($arg, '-(\d\d:\d\d)', 1) || ':00' AS INTERVAL), INTERVAL 0 SECOND)
END
