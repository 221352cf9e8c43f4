"""Operators that turn a document corpus into training data for language models.

A *document* is a row with ``doc_id`` and ``text``. Ids may be null or duplicated, and additional columns may have
any name; each operator's docstring describes how it handles such rows. The rest of the library does not depend on this
package.
"""
