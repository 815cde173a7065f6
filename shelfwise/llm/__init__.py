"""Preparation of text corpora for language-model training.

Each module holds one operator on DataFrames of documents or web pages;
``queries`` applies them with production parameters to the tables of a folder.
Operators add result columns to the rows they get. A result column replaces an
input column of the same name; all other columns pass through unchanged.
"""
