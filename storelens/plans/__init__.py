"""End-to-end jobs and report queries.

Every query function takes ``(spark, folder)``, reads the tables it needs from
``folder`` and returns a DataFrame. SQL constants next to a query state the same
result in plain SQL over the input tables; the test suite compares both.
"""
