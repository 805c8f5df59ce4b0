-- Per option series, the earliest expiry on or after 2026-03-13, ties to the smallest symbol.
WITH dim AS (
    SELECT trading_symbol, underlying_symbol, segment, instrument_type, strike_price, lot_size,
        CASE WHEN regexp_full_match(expiry_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN TRY_CAST(TRY_STRPTIME(expiry_date, '%Y-%m-%d') AS DATE) END AS expiry_date
    FROM (SELECT DISTINCT ON (exchange_token) * FROM instruments ORDER BY exchange_token)
),
live AS (
    SELECT * FROM dim
    WHERE segment = 'FNO' AND instrument_type IN ('CE', 'PE') AND strike_price IS NOT NULL
      AND expiry_date IS NOT NULL AND expiry_date >= DATE '2026-03-13'
)
SELECT underlying_symbol, instrument_type, strike_price, trading_symbol, expiry_date, lot_size
FROM (
    SELECT *, row_number() OVER (PARTITION BY underlying_symbol, instrument_type, strike_price
                                 ORDER BY expiry_date, trading_symbol) AS rn
    FROM live
) WHERE rn = 1
