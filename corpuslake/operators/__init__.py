"""DataFrame transformations. They use no storage paths and take the current time as an argument.

``bronze`` refers to raw documents, ``normalized`` to documents with ``cleaned_text`` added, and
``silver`` to normalized documents that passed the quality checks.
"""
