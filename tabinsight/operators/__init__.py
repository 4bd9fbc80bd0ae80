"""Reusable DataFrame operators.

Each takes DataFrames and column names (or a :class:`~tabinsight.spec.TableSpec`) and
returns a DataFrame or a standard MLlib model; none reads or writes a fixed path.
"""
