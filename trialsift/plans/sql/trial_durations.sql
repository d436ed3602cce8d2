SELECT * FROM ${timed_trials} WHERE duration_months IS NOT NULL
