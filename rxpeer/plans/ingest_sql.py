"""Reference SQL (DuckDB dialect) for the ingest jobs, used by the tests.

Each constant states what one job of ingest_jobs returns, over views named
after the input tables.
"""

RESENT_FILE_CHECK_SQL = r"""WITH lines AS (
  SELECT file_name, line_no,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
  FROM release_lines
),
resent AS (
  SELECT DISTINCT file_name, left(file_name, length(file_name) - length('_resend.csv')) || '.csv' AS original_file
  FROM lines WHERE suffix(file_name, '_resend.csv')
),
pairs AS (SELECT DISTINCT file_name, line_no, text FROM lines)
SELECT r.file_name, r.original_file,
       EXISTS (SELECT 1 FROM lines o WHERE o.file_name = r.original_file) AS original_present,
       EXISTS (SELECT 1 FROM lines o WHERE o.file_name = r.original_file)
       AND NOT EXISTS (
         (SELECT line_no, text FROM pairs WHERE file_name = r.file_name)
         EXCEPT (SELECT line_no, text FROM pairs WHERE file_name = r.original_file))
       AND NOT EXISTS (
         (SELECT line_no, text FROM pairs WHERE file_name = r.original_file)
         EXCEPT (SELECT line_no, text FROM pairs WHERE file_name = r.file_name)) AS identical,
       (SELECT count(*) FROM lines l WHERE l.file_name = r.file_name) AS lines
FROM resent r"""
