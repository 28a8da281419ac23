SELECT market_id, source_file, received_at, sheet_row, time_header, time_text, zone_header, load_mw, workbook
FROM cells
QUALIFY row_number() OVER (
    PARTITION BY market_id, workbook, sheet_row, zone_header
    ORDER BY received_at DESC, source_file DESC,
             CASE WHEN isnan(load_mw) THEN NULL ELSE load_mw END DESC NULLS LAST) = 1
