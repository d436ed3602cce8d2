WITH cleaned AS ${trials}
FROM ${with_duration}
