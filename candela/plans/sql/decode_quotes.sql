-- Usable quotes: first value of the JSON object when it is a number; re-sent rows once.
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
SELECT trading_symbol, ts, recv_ts, ltp FROM quotes
