"""Predefined queries over a folder of input tables, each taking ``(spark, data_dir)``.

Queries that write data run their job in a temporary warehouse. To persist a job's output,
call it from ``lapsewise.plans`` or ``lapsewise.streaming`` with your own warehouse.

Each module has a matching ``NAME_sql`` module with equivalent DuckDB queries where SQL can express
them. The tests compare the results of the two.
"""
