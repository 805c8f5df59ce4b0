-- Vendor bars inside the exchange session (weekdays, 09:15 <= time < 15:30 market time).
WITH typed AS (
    SELECT v.ticker, v.Datetime AS ts, v.Open AS open, v.High AS high, v.Low AS low, v.Close AS close, v.Volume AS volume
    FROM vendor_bars v WHERE v.Close IS NOT NULL AND lower(CAST(v.Close AS VARCHAR)) <> 'nan'
),
normalized AS (
    SELECT u.underlying, t.ts, max(t.open) AS open, max(t.high) AS high, max(t.low) AS low, max(t.close) AS close,
        max(t.volume) AS volume
    FROM typed t JOIN universe u ON u.vendor_symbol = t.ticker
    GROUP BY u.underlying, t.ts
)
SELECT underlying, ts, open, high, low, close, volume FROM normalized
WHERE isodow(ts AT TIME ZONE 'Asia/Kolkata') <= 5
  AND CAST(ts AT TIME ZONE 'Asia/Kolkata' AS TIME) >= TIME '09:15:00'
  AND CAST(ts AT TIME ZONE 'Asia/Kolkata' AS TIME) < TIME '15:30:00'
