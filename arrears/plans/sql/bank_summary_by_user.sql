-- Per user: trades, income and outcome totals, salary trades, latest positive trade time.
SELECT userid, count(*)::BIGINT AS trades,
       coalesce(sum(trade_amount) FILTER (WHERE trade_type = 0), 0.0) AS income_total,
       coalesce(sum(trade_amount) FILTER (WHERE trade_type = 1), 0.0) AS outcome_total,
       count(*) FILTER (WHERE salary_tag = 1)::BIGINT AS salary_trades,
       max(CASE WHEN tm_encode > 0 THEN tm_encode END) AS last_tm
FROM bank_detail GROUP BY userid
