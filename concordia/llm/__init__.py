"""Preparation of training text: cleaning, near-copy search, mixing, encoding and storage.

Each module holds one operation with its own general interface; ``jobs``
applies the operations to the tables of a data folder.
"""
