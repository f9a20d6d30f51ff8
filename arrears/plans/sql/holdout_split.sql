-- Labelled users with features: 'validation' when the seeded key hash falls below 5%.
SELECT userid, CASE WHEN ('0x' || substr(md5('0:' || userid::VARCHAR), 1, 8))::UBIGINT / 4294967296.0 < 0.05
                    THEN 'validation' ELSE 'train' END AS set
FROM (SELECT DISTINCT userid FROM overdue WHERE userid IN (SELECT userid FROM user_info UNION SELECT userid FROM bill_detail UNION SELECT userid FROM browse_history UNION SELECT userid FROM loan_time))
