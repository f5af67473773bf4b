SELECT file_path, split_part(file_path, '/', 2) AS file,
       octet_length(raw_bytes) AS n_bytes, sha256(raw_bytes) AS sha256
FROM run_files
WHERE len(string_split(file_path, '/')) = 2 AND ends_with(file_path, '.run')
