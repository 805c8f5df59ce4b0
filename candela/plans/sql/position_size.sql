-- Default-budget quantity of every usable quote; lot size from the smallest token that has one.
WITH distinct_rows AS (
    SELECT trading_symbol, ts, payload, min(recv_ts) AS recv_ts FROM quote_payloads GROUP BY trading_symbol, ts, payload
),
keyed AS (
    SELECT *, TRY(json_type(CAST(payload AS JSON))) AS root, TRY(json_keys(payload)[1]) AS k FROM distinct_rows
),
valued AS (
    SELECT *,
        TRY(json_type(json_extract(payload, concat('$."', coalesce(k, '_'), '"')))) AS kind,
        TRY(CAST(json_extract(payload, concat('$."', coalesce(k, '_'), '"')) AS DOUBLE)) AS value
    FROM keyed
),
quotes AS (
    SELECT trading_symbol, ts, recv_ts, value AS ltp FROM valued
    WHERE root = 'OBJECT' AND k IS NOT NULL AND kind IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
)
,
lots AS (
    SELECT trading_symbol, arg_min(lot_size, exchange_token) AS lot_size
    FROM (SELECT DISTINCT ON (exchange_token) * FROM instruments ORDER BY exchange_token)
    WHERE lot_size IS NOT NULL GROUP BY trading_symbol
),
sized AS (
    SELECT q.*, l.lot_size, 100000.0 * 1 / 100 AS budget, q.ltp * 20 / 100 AS unit FROM quotes q LEFT JOIN lots l USING (trading_symbol)
),
capped AS (
    SELECT *, CASE WHEN unit > 0 THEN CAST(floor(budget / unit) AS BIGINT) END AS by_risk FROM sized
)
SELECT trading_symbol, ts, recv_ts, ltp, lot_size,
    CASE WHEN lot_size IS NULL THEN NULL
         WHEN unit <= 0 THEN lot_size
         ELSE greatest(least(lot_size, by_risk - by_risk % lot_size), 0) END AS quantity
FROM capped
