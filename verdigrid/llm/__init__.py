"""Text corpus preparation for language-model training: filtering, deduplication, mixing, encoding.

Each operator takes DataFrames with the columns listed in its docstring, such as ``doc_id`` and
``text``. All other columns are ignored, regardless of their names.
"""

from verdigrid.shipping import register_pickle_by_value

register_pickle_by_value(__name__)
