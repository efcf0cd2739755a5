SELECT month, section, count(*) FILTER (state = 'late') AS deductions,
       sum(if(state = 'late', tax, 0))::DECIMAL(28, 2) AS tax,
       (max(deposit_date - due) FILTER (state = 'late'))::INT AS most_days_late,
       sum(if(state = 'late', floor(tax::DECIMAL(28, 2) * months * 0.015 + 0.9999), 0))::BIGINT AS interest,
       count(*) FILTER (state = 'undated') AS undated_deductions,
       sum(if(state = 'undated', tax, 0))::DECIMAL(28, 2) AS undated_tax,
       count(*) FILTER (state = 'reversal') AS reversals,
       sum(if(state = 'reversal', tax, 0))::DECIMAL(28, 2) AS reversed_tax
FROM (
    SELECT f.*, deposit_date, last_day(month) + if(month(month) = 3, 30, 7) AS due,
           date_diff('month', month, deposit_date) + 1 AS months,
           CASE WHEN f.tax < 0 THEN 'reversal' WHEN f.tax = 0 THEN NULL
                WHEN deposit_date IS NULL THEN 'undated' WHEN deposit_date > due THEN 'late' END AS state
    FROM $parse_returns f JOIN $challan_summary USING (source, challan_no, challan_date)
)
WHERE state IS NOT NULL
GROUP BY month, section
