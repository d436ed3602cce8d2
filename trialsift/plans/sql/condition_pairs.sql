SELECT * FROM ${pairs}
