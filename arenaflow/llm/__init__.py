"""Text operators for preparing language-model training data.

Each module holds one operator: functions from DataFrames to DataFrames that
take every parameter explicitly, and a job taking ``(spark, tables_dir)`` that
applies the operator to the whole table of documents or conversations.
"""
