-- Tick feed defects per underlying and market date; flags count distinct seqs with such a row.
WITH rows_ AS (
    SELECT *, ts AT TIME ZONE 'Asia/Kolkata' AS lt, CAST(ts AT TIME ZONE 'Asia/Kolkata' AS DATE) AS trade_date
    FROM ticks
),
per_seq AS (
    SELECT underlying, trade_date, seq, count(*) AS n,
        bool_or(price IS NULL) AS null_price,
        bool_or(price IS NOT NULL AND (isnan(price) OR price = CAST('NaN' AS DOUBLE))) AS nan_price,
        bool_or(price IS NOT NULL AND NOT isnan(price) AND price <> CAST('NaN' AS DOUBLE) AND price <= 0) AS nonpositive_price,
        bool_or(isodow(lt) > 5 OR CAST(lt AS TIME) < TIME '09:15:00' OR CAST(lt AS TIME) >= TIME '15:30:00') AS off_session,
        bool_or(epoch_us(recv_ts) - epoch_us(ts) > 600000000) AS late,
        max((epoch_us(recv_ts) - epoch_us(ts)) / 1000000.0) AS delay
    FROM rows_ GROUP BY underlying, trade_date, seq
)
SELECT underlying, trade_date, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS distinct_seq,
    CAST(sum(n) AS BIGINT) - count(*) AS repeated_rows,
    count(*) FILTER (WHERE null_price) AS null_price,
    count(*) FILTER (WHERE nan_price) AS nan_price,
    count(*) FILTER (WHERE nonpositive_price) AS nonpositive_price,
    count(*) FILTER (WHERE off_session) AS off_session,
    count(*) FILTER (WHERE late) AS late,
    max(delay) AS max_delay_seconds
FROM per_seq GROUP BY underlying, trade_date
