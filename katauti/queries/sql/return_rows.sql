-- The rows of deduction tables other than banners, each with its table's header and the heading and banner above it.
WITH blocks AS (
    SELECT *, [trim(coalesce(cell, ''), $SPACE) FOR cell IN coalesce(cells, [])] AS texts,
           upper(regexp_extract(trim(text, $SPACE), '\A([0-9]{3}[A-Za-z]?)[' || $SPACE || ']*-', 1)) AS heading
    FROM return_blocks
), body AS (
    SELECT r.source, r.block_no, r.row_no, r.cells, r.texts, t.texts AS header, h.heading AS section, h.block_no AS heading_no,
           len(list_distinct(r.texts)) <= 1 AS is_banner,
           regexp_extract(r.texts[1], '\A(.*?)[' || $SPACE || ']*:[' || $SPACE || ']*([A-Z]{5}[0-9]{4}[A-Z])\z', ['name', 'pan']) AS named
    FROM blocks r
    JOIN blocks t ON (t.source, t.block_no, t.row_no, t.kind) = (r.source, r.block_no, 0, 'table_row')
    ASOF JOIN (SELECT * FROM blocks WHERE kind = 'paragraph' AND heading <> '') h ON h.source = r.source AND r.block_no >= h.block_no
    WHERE r.kind = 'table_row' AND r.row_no > 0 AND contains(t.texts[1], 'Date of Payment')
)
SELECT source, block_no, row_no, section, nullif(banner.name, '') AS vendor, banner.pan, cells, texts, header
FROM (
    SELECT *, last_value(CASE WHEN is_banner AND named.pan <> '' THEN named END IGNORE NULLS)
                  OVER (PARTITION BY source, heading_no ORDER BY block_no, row_no) AS banner
    FROM body
)
WHERE NOT is_banner
