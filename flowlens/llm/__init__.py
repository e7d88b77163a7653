"""Operators that turn a crawled text corpus into training data.

Each module holds one operator with its own general interface;
``queries`` applies every operator to the tables of a folder.
"""
