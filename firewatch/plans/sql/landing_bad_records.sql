-- uses: bronze
-- Landed lines the ingest rejects.
SELECT file_name, line_no, value FROM landing_marked WHERE NOT is_good
