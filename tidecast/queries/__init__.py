"""Ready-made queries: functions from a session and a folder of input tables to a DataFrame.

Each shows one operator or job at work on whole tables. Those that store something use a fresh warehouse in the
cluster's shared folder and never touch the inputs. The folder ``sql`` holds an independent DuckDB statement for
every query whose result can be stated exactly.
"""
