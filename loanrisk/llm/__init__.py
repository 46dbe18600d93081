"""Text corpus preprocessing for language model training.

* Filters: ``toxicity``, ``quality``, ``url_filter``, ``decontamination``.
* Deduplication: ``near_duplicates``, ``repeated_passages``.
* Training data layout: ``sharding``, ``packing``, ``token_files``.
* Embedding search: ``kd_search``.

``jobs`` applies each operator to a directory of tables. Nothing else in ``loanrisk`` depends on
this package.
"""

from loanrisk.session import register_module_by_value

register_module_by_value(__name__)
