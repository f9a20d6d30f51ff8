-- Per user and trade type: trades, mean amount and mean time.
SELECT userid, trade_type, count(*)::BIGINT AS trades, avg(trade_amount) AS mean_amount, avg(tm_encode) AS mean_tm
FROM bank_detail
WHERE trade_type IS NOT NULL
GROUP BY userid, trade_type
