-- Labelled users with features: label (the larger of two) and weight 0.1 for positives.
SELECT userid, max(label) AS label, (CASE WHEN max(label) = 1 THEN 0.1 ELSE 1.0 END)::DOUBLE AS weight
FROM overdue WHERE userid IN (SELECT userid FROM user_info UNION SELECT userid FROM bill_detail UNION SELECT userid FROM browse_history UNION SELECT userid FROM loan_time) GROUP BY userid
