"""Preparation of training text for language models.

Every module holds one operator as DataFrame-to-DataFrame functions; ``jobs``
applies them to the tables of a folder.  Tables of documents have the columns
``doc_id long, text string, lang string, source string``; other columns pass
through or are ignored.
"""
