SELECT rank() OVER (ORDER BY month_label NULLS LAST, vendor NULLS LAST, pan NULLS LAST) AS position, * FROM $reconcile_filing
