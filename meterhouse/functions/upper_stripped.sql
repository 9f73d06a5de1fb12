-- Stripped text in upper case. DuckDB maps letter by letter, so the sharp s is spelled out first.
upper(replace(stripped{$arg}, 'ß', 'ss'))
