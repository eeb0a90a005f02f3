"""Jobs over a folder of input tables, each `(spark, folder) -> DataFrame`.

Every job reads the tables it needs from `folder`, composes operators, writes
what it must (day files, tables, index, quarantine reports) under a fresh
folder in the session's shared checkpoint directory, and returns its result.
"""
