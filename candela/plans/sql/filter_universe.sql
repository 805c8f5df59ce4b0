-- Every landed tick row whose underlying is exactly a universe underlying.
SELECT t.seq, t.underlying, t.ts, t.price, t.size, t.recv_ts
FROM ticks t
WHERE t.underlying IN (SELECT underlying FROM universe)
