SELECT row_id, nct_number, completion_year FROM ${completed} WHERE on_diabetes
