WITH raw_trials AS {{newest_updates}}
SELECT condition_name, n_trials, completed, abandoned FROM {{condition_outcomes_distinct}}
