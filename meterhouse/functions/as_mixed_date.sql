-- Text read as an ISO, day-first or month-first date with an optional time.
CASE
    WHEN regexp_full_match(stripped{$arg}, '\d\d?/\d\d?/\d{4}( \d\d?:\d\d(:\d\d)?)?') THEN coalesce(
        try_strptime(stripped{$arg}, ['%d/%m/%Y', '%d/%m/%Y %H:%M', '%d/%m/%Y %H:%M:%S']),
        try_strptime(stripped{$arg}, ['%m/%d/%Y', '%m/%d/%Y %H:%M', '%m/%d/%Y %H:%M:%S'])
    )
    WHEN NOT regexp_matches($arg, 'Z|[+-]\d\d:') THEN as_instant{$arg}
END
