"""Operators that prepare text corpora for language-model training.

Every module holds one operator. The operators take DataFrames of documents
and return DataFrames; paths to tokenizer files are arguments.
"""
