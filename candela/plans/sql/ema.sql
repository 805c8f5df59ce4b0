-- Recursive EMAs of close (spans 9, 12, 26) seeded with each underlying's first close.
WITH first_copy AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY seq ORDER BY recv_ts, price IS NULL, price) AS rn FROM ticks
    ) WHERE rn = 1
),
clean AS (
    SELECT seq, underlying, ts, price, size, recv_ts, ts AT TIME ZONE 'Asia/Kolkata' AS lt
    FROM first_copy
    WHERE price IS NOT NULL AND NOT isnan(price) AND price <> CAST('NaN' AS DOUBLE) AND price > 0
),
session_ticks AS (
    SELECT *,
        to_timestamp((epoch_us(ts) - ((epoch_us(lt) - 33300000000) % 300000000 + 300000000) % 300000000) / 1000000.0) AS bar_ts
    FROM clean
    WHERE isodow(lt) <= 5 AND CAST(lt AS TIME) >= TIME '09:15:00' AND CAST(lt AS TIME) < TIME '15:30:00'
),
bars AS (
    SELECT underlying, bar_ts AS ts,
        arg_min(price, (ts, seq)) AS open, max(price) AS high, min(price) AS low,
        arg_max(price, (ts, seq)) AS close,
        CAST(sum(coalesce(size, 0)) AS BIGINT) AS volume, count(*) AS tick_count
    FROM session_ticks
    GROUP BY underlying, bar_ts
)
,
hist AS (SELECT underlying, ts, list(CAST(close AS DOUBLE)) OVER (PARTITION BY underlying ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c FROM bars)
SELECT underlying, ts,
    list_reduce(c, lambda a, x: (1 - CAST(0.2 AS DOUBLE)) * a + CAST(0.2 AS DOUBLE) * x) AS ema_9,
    list_reduce(c, lambda a, x: (1 - CAST(2 AS DOUBLE) / 13) * a + (CAST(2 AS DOUBLE) / 13) * x) AS ema_12,
    list_reduce(c, lambda a, x: (1 - CAST(2 AS DOUBLE) / 27) * a + (CAST(2 AS DOUBLE) / 27) * x) AS ema_26
FROM hist
