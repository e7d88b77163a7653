-- Raw lines without the honeypot captures, matched on whole path segments.
SELECT path, line_no, line, landed_at FROM conn_lines WHERE NOT list_has_any(string_split(path, '/'), ['Honeypot-Capture-4-1', 'Honeypot-Capture-5-1', 'Honeypot-Capture-7-1'])
