"""All jobs and reports, exposed as functions that take a SparkSession and an input directory.

Queries never modify the input directory. Those that write data use a scratch warehouse in the
cluster's shared directory and return what they wrote, so they are safe dry runs of the real jobs.
Where a query can be expressed in SQL, `holdfast.queries.sql` has the statement under the same name.
"""
