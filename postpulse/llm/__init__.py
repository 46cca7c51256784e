"""Preparation of training text for language models: operators on tables of documents.

Each module holds one operator that takes and returns DataFrames; ``queries``
applies them to the standard tables. Executors need this package on their
Python path (for example through ``--py-files``).
"""
