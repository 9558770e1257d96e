SELECT *, string_split(path, '/')[-2] AS department, string_split(path, '/')[-1] AS source_file
FROM spend_files
WHERE ends_with(path, '.csv')
