-- A postcode in upper case without any white space.
upper(regexp_replace($arg, '[\t-\r\x1c-\x1f\x85\pZ]', '', 'g'))
