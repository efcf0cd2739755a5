SELECT l.*, coalesce(c.section, 'NA') AS mapped_section, coalesce(o.section, c.section, 'NA') AS section,
       o.vendor_key AS override_key, o.section AS override_section, o.applicable AS override_applicable,
       o.reason AS override_reason
FROM $lines_with_vendors l
LEFT JOIN $ledger_keys k ON k.name = l.ledger
LEFT JOIN $cached_sections c ON c.ledger_key = k.ledger_key
LEFT JOIN $overrides_in_force o ON o.vendor_key = lower(trim(l.vendor, $SPACE))
