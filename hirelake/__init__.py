"""hirelake: job-posting analytics on Spark.

Loads CSV history exports and JSON job-board feeds into bronze landing tables,
cleans and audits them in a silver layer, and reports on open roles, hiring
activity and time to fill in a gold layer.  Every step is a DataFrame function,
so Catalyst plans a whole report from the landing tables to the final sort.
"""

__version__ = "0.1.0"
