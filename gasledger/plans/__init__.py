"""Named queries. Each is a function ``(spark, folder) -> DataFrame`` that reads the
landed tables in ``folder`` and composes operators into one logical plan."""
