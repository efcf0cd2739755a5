WITH section_cache AS $refresh_section_cache
SELECT * FROM $filing_vendor_pan_summary
