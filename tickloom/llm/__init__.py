"""Training corpus preparation: text extraction, filtering, deduplication and packing.

Operators take a DataFrame of documents with at least ``doc_id`` and ``text``. Reporting operators
return ``doc_id`` plus their result columns; filtering and editing operators preserve the input
columns, regardless of their names. Nothing else in the library depends on this package.
"""

from tickloom.session import register_pickle_by_value

register_pickle_by_value(__name__)
