-- Each file's rejected share, against that of the other files of its source.
-- uses: checked_records
SELECT source_name, source_file, n AS record_count, bad AS rejected_records, main_reason,
    ((20000 * bad + n) // (2 * n)) / 10000 AS rejected_rate,
    ((20000 * other_bad + others) // nullif(2 * others, 0)) / 10000 AS usual_rejected_rate,
    (bad - n * usual) / sqrt(n * usual * (1 - usual)) > 4 AS is_suspect
FROM (
    SELECT source_name, source_file,
        sum(records)::BIGINT AS n,
        sum(rejects)::BIGINT AS bad,
        first(rejection_reason ORDER BY rejects DESC, rejection_reason) AS main_reason,
        sum(n) OVER (PARTITION BY source_name) - n AS others,
        sum(bad) OVER (PARTITION BY source_name) - bad AS other_bad,
        (other_bad + 1) / (others + 2) AS usual
    FROM (
        SELECT source_name, source_file, rejection_reason,
            count(*) AS records, count(rejection_reason) AS rejects
        FROM checked_records
        GROUP BY ALL
    )
    GROUP BY source_name, source_file
)
