"""DataFrame-to-DataFrame operators used to compose the jobs in ``lodgelens.plans``.

Operators expect missing values to be null. Tables read through ``lodgelens.sources`` contain no NaN; pass any other
table through ``lodgelens.sources.tables.replace_nan_with_null`` first.
"""
