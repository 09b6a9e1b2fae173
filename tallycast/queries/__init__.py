"""Built-in queries. Each takes a SparkSession and the input directory and returns a DataFrame.

A query that wraps a job runs it in a scratch directory and returns its output. To persist the
output, call the job in ``tallycast.plans`` or ``tallycast.streaming`` with your own output directory.
"""
