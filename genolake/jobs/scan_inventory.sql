-- scan_inventory: reference statement of the job's result, over the input tables.
SELECT path, string_split(path, '/')[-2] AS directory, file_name, size_bytes FROM held_files
