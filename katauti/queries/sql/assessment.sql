-- The tax on the rows of "assessed", with totals taken within each scope and all limits multiplied by scale.
WITH totalled AS (
    SELECT l.*, coalesce(d.pan, 'PAN not found') AS pan, upper(trim(l.section, $SPACE)) AS tidy,
           coalesce(CASE WHEN d.individual THEN r.rate_individual ELSE r.rate END, 0) AS listed_rate,
           coalesce(r.limit1, 0)::DECIMAL(28, 2) * scale AS total_limit, r.limit2::DECIMAL(28, 2) AS limit2,
           CASE WHEN l.section <> 'NA' THEN sum(amount) OVER alike END::DECIMAL(28, 2) AS vendor_total,
           (sum(amount) OVER (alike ORDER BY month NULLS LAST, voucher_key, seq) - amount)::DECIMAL(28, 2) AS prior
    FROM assessed l
    LEFT JOIN $clean_section_rates r ON r.section = l.section
    LEFT JOIN $vendor_pan_directory d ON d.party_key = replace(lower(trim(l.vendor, $SPACE)), ' ', '')
    WINDOW alike AS (PARTITION BY scope, scale, vendor, l.section)
), decided AS (
    SELECT *,
           CASE WHEN override_applicable = 'yes' THEN 'Yes'
                WHEN override_applicable = 'no' OR tidy IN ('NA', '192') THEN 'No'
                WHEN abs(vendor_total) >= total_limit OR abs(amount) >= limit2 * scale THEN 'Yes'
                ELSE 'No' END AS applicable,
           CASE WHEN override_key IS NOT NULL THEN 'Hardcoded - ' || coalesce(override_reason, 'Reason Not Provided')
                WHEN tidy IN ('NA', 'NONE', 'NULL') THEN 'Section NA'
                WHEN tidy = '192' THEN 'Section 192 - Salary (not applicable)'
                WHEN abs(vendor_total) >= total_limit THEN 'Above Limit 1'
                WHEN abs(amount) >= limit2 * scale THEN 'Above Limit 2 (' || limit2::DOUBLE || ')'
                ELSE 'Below Limits' END AS reason,
           abs(prior) + abs(amount) - 5000000 * scale AS excess
    FROM totalled
), based AS (
    SELECT *, CASE applicable WHEN 'Yes' THEN listed_rate ELSE 0 END::DECIMAL(7, 4) AS rate,
           CASE WHEN applicable = 'No' THEN 0
                WHEN section <> '194Q' OR abs(prior) >= 5000000 * scale THEN amount
                ELSE greatest(excess, 0) * sign(amount) END::DECIMAL(18, 2) AS base
    FROM decided
)
SELECT *, (sign(base) * sign(rate) * floor(abs(base::DECIMAL(28, 2) * rate * 0.01) + 0.9999))::BIGINT AS tax FROM based
