"""Job definitions. Each job takes a SparkSession and a data location and returns a DataFrame.

Jobs that write output accept a `target`, which defaults to scratch space that lasts only as long as
the application. Each module has a companion `<module>_sql` with equivalent DuckDB SQL queries.
"""
