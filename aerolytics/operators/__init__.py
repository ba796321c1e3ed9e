"""Pure DataFrame operators: they take DataFrames and return a DataFrame.

Operators never collect, cache or read paths; the jobs in ``aerolytics.plans`` wire them
to tables.
"""
