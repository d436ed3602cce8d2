SELECT topic, term, (SELECT count(*) FROM trial_records WHERE contains(conditions, term)) AS n_rows
FROM (SELECT DISTINCT topic, term FROM topic_terms WHERE topic <> '' AND term <> '')
