SELECT
    tariff_id,
    upper_stripped{s.postal_code} AS postal_code,
    as_number{s.rate_per_kwh} AS rate_per_kwh,
    as_flag{s.is_peak_pricing} AS is_peak_pricing,
    as_instant{s.effective_from} AS effective_from
FROM stg_utility_tariffs s
