-- One profile per user: the greatest row by the codes in order (NULL lowest), row count, conflicts.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY userid ORDER BY sex DESC NULLS LAST, occupation DESC NULLS LAST, education DESC NULLS LAST, marriage DESC NULLS LAST, household DESC NULLS LAST) AS rn FROM user_info),
d AS (SELECT userid, count(*) AS n FROM (SELECT DISTINCT userid, sex, occupation, education, marriage, household FROM user_info) GROUP BY userid),
c AS (SELECT userid, count(*)::BIGINT AS profile_rows FROM user_info GROUP BY userid)
SELECT r.userid, r.sex, r.occupation, r.education, r.marriage, r.household, c.profile_rows, d.n >= 2 AS conflicting
FROM r JOIN c ON r.userid = c.userid JOIN d ON r.userid = d.userid WHERE rn = 1
