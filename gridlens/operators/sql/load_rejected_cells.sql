SELECT market_id, workbook, sheet_row, zone_header, time_text, load_mw, reason
FROM classified_cells WHERE reason IS NOT NULL
