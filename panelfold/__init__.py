"""Side-by-side reports from dated snapshot tables, on Apache Spark.

``panelfold.plans.jobs`` holds ready-to-run jobs over a folder of tables;
``panelfold.plans.report`` builds and exports reports from DataFrames.
"""
