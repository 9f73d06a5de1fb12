-- Stripped text with one leading capital.
upper(left(stripped{$arg}, 1)) || lower(substr(stripped{$arg}, 2))
