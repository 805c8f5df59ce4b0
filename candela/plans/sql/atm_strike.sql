-- At-the-money strike of every bar's close, halves to even; step from the universe, else 50.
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
steps AS (
    SELECT t.underlying, coalesce(u.strike_step, 50) AS strike_step
    FROM (SELECT DISTINCT underlying FROM ticks) t LEFT JOIN universe u ON u.underlying = t.underlying
)
SELECT b.underlying, b.ts, b.close, s.strike_step,
    CAST(round_even(b.close / s.strike_step, 0) * s.strike_step AS BIGINT) AS atm_strike
FROM bars b LEFT JOIN steps s ON s.underlying = b.underlying
