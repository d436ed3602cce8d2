SELECT * FROM ${trials}
