"""The jobs, grouped by the data they work on.

A job is a function of a session and the folder with the input tables. It returns its result as a DataFrame,
and if it writes anything it takes an ``out_dir``. The ``.sql`` file named after a job states the same result
in plain DuckDB SQL; the tests hold the two against each other.
"""
