"""Operators that turn crawled text, embeddings and chat logs into training data.

Each module holds one operator with its own general interface; ``jobs`` holds
the jobs that apply them to a folder of tables.
"""
