-- Means of the last 9 and 21 closes, null until the frame is full.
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
framed AS (
    SELECT underlying, ts,
        row_number() OVER w AS n,
        CAST(sum(CAST(close AS DECIMAL(24, 8))) OVER (w ROWS BETWEEN 8 PRECEDING AND CURRENT ROW) AS DOUBLE) AS s9,
        CAST(sum(CAST(close AS DECIMAL(24, 8))) OVER (w ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) AS DOUBLE) AS s21
    FROM bars
    WINDOW w AS (PARTITION BY underlying ORDER BY ts)
)
SELECT underlying, ts,
    CASE WHEN n >= 9 THEN s9 / 9 END AS ma_fast,
    CASE WHEN n >= 21 THEN s21 / 21 END AS ma_slow
FROM framed
