"""Named jobs over a folder of stored tables.

Each function takes ``(spark, folder)``, reads the tables it needs from
``folder`` and returns the job's result as a DataFrame.  Batch jobs are
lazy; streaming jobs run their stream to completion over the stored records
(``availableNow``) and return the table their sink wrote.
"""
