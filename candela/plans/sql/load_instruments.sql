-- One row per exchange_token with the expiry parsed from YYYY-MM-DD.
SELECT exchange_token, trading_symbol, underlying_symbol, segment, instrument_type, strike_price,
    CASE WHEN regexp_full_match(expiry_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(TRY_STRPTIME(expiry_date, '%Y-%m-%d') AS DATE) END AS expiry_date,
    lot_size, exchange
FROM (SELECT DISTINCT ON (exchange_token) * FROM instruments ORDER BY exchange_token)
