"""The literacy indicator wired from the operators: silver and gold plans and report queries.

Query functions take ``(spark, folder)``, where ``folder`` holds the source tables, and
return a lazy DataFrame; guards that must stop a job run as small Spark jobs first.
"""
