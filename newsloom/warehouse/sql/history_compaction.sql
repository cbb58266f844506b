-- uses: landed_bylines
SELECT landed_bylines.*, count(DISTINCT file_name) OVER (PARTITION BY year) AS n_batches,
    ceil(count(*) OVER (PARTITION BY year) / 250000)::BIGINT AS n_files
FROM landed_bylines JOIN landing_lines USING (line_id)
