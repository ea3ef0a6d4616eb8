-- Passed and failed first arrivals per rule.
-- uses: rule_checks
SELECT source_name, rule_name,
    count(*) FILTER (passed) AS passed_records,
    count(*) FILTER (NOT passed) AS failed_records
FROM rule_checks
GROUP BY ALL
