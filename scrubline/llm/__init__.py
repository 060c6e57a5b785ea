"""Operators that turn crawled text into training data for language models.

Each module holds one operator as a function from DataFrame to DataFrame;
:mod:`~scrubline.llm.jobs` applies them to the tables of a source folder.
Nothing else in the library imports this package.
"""
