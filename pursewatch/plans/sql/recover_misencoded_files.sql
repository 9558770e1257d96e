-- uses: file_audit
SELECT path, b.status AS status_before, a.status AS status_after,
    b.kept AS kept_before, a.kept AS kept_after, b.spend AS spend_before, a.spend AS spend_after
FROM file_audit b JOIN file_audit a USING (path)
WHERE a.reread AND NOT b.reread AND a.status <> 'unknown_department'
