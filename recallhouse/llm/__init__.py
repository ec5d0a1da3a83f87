"""Audit, filter and encode a text corpus for language-model training.

Document operators read the ``doc_id`` and ``text`` columns. Other columns never affect the result,
regardless of their names: operators that score or classify rows drop them, and filters keep them.
"""

from recallhouse.session import ship_modules_with_tasks

ship_modules_with_tasks(__name__)
