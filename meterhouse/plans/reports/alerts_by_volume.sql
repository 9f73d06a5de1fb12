-- uses: alert_summary
SELECT row_number() OVER (ORDER BY alert_count DESC, security_level NULLS LAST)::INTEGER AS "position", *
FROM alert_summary
