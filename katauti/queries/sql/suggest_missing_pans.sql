SELECT vendor, count(d.party_key) AS candidates,
       first(d.name ORDER BY edits, d.party_key) AS suggested_name, first(d.pan ORDER BY edits, d.party_key) AS suggested_pan,
       min(edits)::INT AS edits
FROM $unknown_vendors
LEFT JOIN (
    -- DuckDB counts edits in bytes, so each pair is first spelled in an alphabet of single bytes.
    SELECT *, levenshtein(translate(typed_key, alphabet, plain), translate(party_key, alphabet, plain)) AS edits
    FROM (
        SELECT *, array_to_string(list_distinct(regexp_extract_all(typed_key || party_key, '(?s).')), '') AS alphabet,
               array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS plain
        FROM (SELECT DISTINCT typed_key FROM $unknown_vendors) JOIN $vendor_pan_directory ON levenshtein(typed_key, party_key) <= 8
        WHERE pan <> 'PAN not found'
    )
    WHERE edits <= 2
) d USING (typed_key)
GROUP BY vendor
