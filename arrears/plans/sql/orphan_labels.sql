-- Distinct labels whose user occurs in no other input table.
SELECT DISTINCT userid, label FROM overdue WHERE userid NOT IN (SELECT userid FROM user_info UNION SELECT userid FROM bill_detail UNION SELECT userid FROM browse_history UNION SELECT userid FROM bank_detail UNION SELECT userid FROM loan_time)
