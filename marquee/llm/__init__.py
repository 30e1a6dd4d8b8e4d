"""Operators that prepare web-scale text for language-model training.

Each module holds one operator that takes DataFrames or columns, and the jobs of
``(spark, tables_dir)`` that apply it to a folder of tables.
"""
