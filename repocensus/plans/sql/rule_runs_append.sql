SELECT * FROM all_runs
