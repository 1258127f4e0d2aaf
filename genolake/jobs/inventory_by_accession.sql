-- inventory_by_accession: reference statement of the job's result, over the input tables.
WITH files AS (
  SELECT path, file_name, size_bytes,
    NULLIF(regexp_extract(file_name, '^GCA_[0-9]+\.[0-9]+'), '') AS accession,
    string_split(path, '/')[-2] AS directory
  FROM held_files
  WHERE starts_with(file_name, 'GCA') AND strpos(substr(file_name, 4), 'fasta') > 0
),
inventory AS (
  SELECT accession, max(path) AS path, count(*) AS n_files, sum(size_bytes) AS total_bytes
  FROM files WHERE accession IS NOT NULL GROUP BY accession
)
SELECT accession, path, n_files, total_bytes FROM inventory
