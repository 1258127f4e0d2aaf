-- accession_from_tokens: reference statement of the job's result, over the input tables.
SELECT rel_path, string_split(rel_path, '/')[-1] AS file_name,
  CASE WHEN length(string_split(rel_path, '/')[-1]) - length(replace(string_split(rel_path, '/')[-1], '_', '')) >= 2
       THEN array_to_string(string_split(string_split(rel_path, '/')[-1], '_')[1:2], '_')
       ELSE string_split(rel_path, '/')[-1] END AS accession
FROM remote_objects
