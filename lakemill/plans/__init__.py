"""Business jobs, each ``job(spark, data_dir, ...) -> DataFrame``: retail, card
transactions, employees, customer files, the logistics flow, roster history, review
table maintenance, data quality, storage and layout, and SQL forms of reports."""
