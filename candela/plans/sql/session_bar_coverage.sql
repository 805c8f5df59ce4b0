-- Per underlying and market date: bars present, missing of 75, first, last and the longest gap.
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
dated AS (
    SELECT underlying, ts, CAST(ts AT TIME ZONE 'Asia/Kolkata' AS DATE) AS trade_date FROM bars
),
gaps AS (
    SELECT *, epoch(ts) - epoch(lag(ts) OVER (PARTITION BY underlying, trade_date ORDER BY ts)) AS gap_s FROM dated
)
SELECT underlying, trade_date, count(*) AS bars, 75 - count(*) AS missing, min(ts) AS first_bar_ts, max(ts) AS last_bar_ts,
    coalesce(CAST(floor(max(gap_s) / 60) AS BIGINT) - 5, 0) AS longest_gap_minutes
FROM gaps GROUP BY underlying, trade_date
