-- Each reader's membership of the three groups that matter.
SELECT reader,
    bool_or(group_name = 'ingenieria') IS TRUE AS in_engineering,
    bool_or(group_name = 'riesgo') IS TRUE AS in_risk,
    bool_or(group_name = 'auditoria') IS TRUE AS in_audit
FROM group_members
WHERE reader IS NOT NULL
GROUP BY reader
