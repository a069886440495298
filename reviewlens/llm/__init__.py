"""Training-corpus operators: tokenising, quality, de-duplication, packing, sharding and archives.

Each module holds one operator on a table of documents; ``jobs`` runs them over
a folder of tables. Nothing outside this package imports it.
"""
