"""Preparing text corpora for language-model training: de-duplication, filtering, packing and sharding.

Every operator takes and returns DataFrames and keeps to the columns it names, so inputs may
carry further columns.  ``ledgerline.llm.jobs`` applies the operators to a folder of tables.
"""
