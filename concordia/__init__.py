"""concordia: check that two copies of a set of tables hold the same data, on Spark.

Every check is a DataFrame job: rows are rendered to one canonical text,
hashed to 32 bits, split into key-ordered chunks and summed, and the two
sides' sums are compared.  Mismatches can then be narrowed to the rows and
columns that differ.  See README.md for the full list of operations.
"""

__version__ = "0.1.0"
