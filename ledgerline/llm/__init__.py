"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own interface and, below it, the job
that applies the operator to a folder of tables (``documents``, ``labels``,
``benchmark``, ``conversations``). Nothing outside this subpackage imports it.
"""
