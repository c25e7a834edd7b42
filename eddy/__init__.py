"""eddy: Spark-native operators for social activity streams, text, graphs and sparse learning data.

Every operator takes and returns DataFrames; batch and streaming inputs share
the same functions wherever Spark allows.  ``eddy.plans`` binds the operators
to the landed tables and holds one job per result.
"""
