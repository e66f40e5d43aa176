"""Training-data preparation: operators that turn a document corpus into
model input, and the queries that run them over a folder of tables.

Nothing else in the package imports this subpackage.
"""
