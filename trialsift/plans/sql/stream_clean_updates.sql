SELECT * FROM ${update_history}
