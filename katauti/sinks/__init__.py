"""Writers for result tables, sorted CSV reports and workbooks."""
