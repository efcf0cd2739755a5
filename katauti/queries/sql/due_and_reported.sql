SELECT month, vendor, pan, section, calculated, 0 AS filed, true AS in_books FROM $calculated_by_month
UNION ALL
SELECT month, vendor, pan, section, 0, filed, false FROM $filed_by_month
