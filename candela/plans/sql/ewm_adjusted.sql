-- Adjusted exponential means (a = 1/14) of gains and losses, null before 14 observations.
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
deltas AS (
    SELECT underlying, ts, row_number() OVER w AS n, close - lag(close) OVER w AS delta
    FROM bars WINDOW w AS (PARTITION BY underlying ORDER BY ts)
),
parts AS (SELECT *, CASE WHEN delta IS NOT NULL THEN greatest(delta, 0.0) END AS gain, CASE WHEN delta IS NOT NULL THEN greatest(-delta, 0.0) END AS loss FROM deltas),
means AS (
    SELECT underlying, ts, n,
        list_reduce(list(gain) OVER w,
            lambda acc, x: CASE WHEN x IS NULL THEN acc ELSE {'n': acc.n * (CAST(13 AS DOUBLE) / 14) + x, 'd': acc.d * (CAST(13 AS DOUBLE) / 14) + 1} END,
            {'n': CAST(0 AS DOUBLE), 'd': CAST(0 AS DOUBLE)}) AS g,
        list_reduce(list(loss) OVER w,
            lambda acc, x: CASE WHEN x IS NULL THEN acc ELSE {'n': acc.n * (CAST(13 AS DOUBLE) / 14) + x, 'd': acc.d * (CAST(13 AS DOUBLE) / 14) + 1} END,
            {'n': CAST(0 AS DOUBLE), 'd': CAST(0 AS DOUBLE)}) AS l
    FROM parts
    WINDOW w AS (PARTITION BY underlying ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
avgs AS (
    SELECT underlying, ts,
        CASE WHEN n - 1 >= 14 THEN g.n / g.d END AS avg_gain,
        CASE WHEN n - 1 >= 14 THEN l.n / l.d END AS avg_loss
    FROM means
)
SELECT underlying, ts, avg_gain, avg_loss FROM avgs
