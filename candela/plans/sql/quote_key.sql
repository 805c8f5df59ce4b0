-- Per distinct contract: quote rows and those keyed by the exchange-prefixed symbol.
WITH symbols AS (SELECT DISTINCT trading_symbol FROM instruments),
counted AS (
    SELECT trading_symbol, count(*) AS quote_rows,
        count(*) FILTER (WHERE TRY(json_keys(payload)[1]) = concat('NSE_', trading_symbol)) AS keyed_rows
    FROM quote_payloads GROUP BY trading_symbol
)
SELECT s.trading_symbol, concat('NSE_', s.trading_symbol) AS quote_key,
    coalesce(c.quote_rows, 0) AS quote_rows, coalesce(c.keyed_rows, 0) AS keyed_rows
FROM symbols s LEFT JOIN counted c USING (trading_symbol)
