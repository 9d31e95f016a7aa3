SELECT pdf_name || '_metadata.json' AS manifest_file, *
FROM sound_runs
QUALIFY run_id = max(run_id) OVER (PARTITION BY pdf_name)
