-- Vendor ticker and strike step (default 50) of each distinct tick underlying.
SELECT t.underlying, u.underlying IS NOT NULL AS in_universe, u.vendor_symbol,
    CAST(coalesce(u.strike_step, 50) AS BIGINT) AS strike_step
FROM (SELECT DISTINCT underlying FROM ticks) t
LEFT JOIN universe u ON u.underlying = t.underlying
