-- uses: file_audit
SELECT path, department, status, kept, dropped FROM file_audit WHERE NOT reread
