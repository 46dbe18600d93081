"""Loan-delinquency modelling on Spark, with and without differential privacy.

Package layers, from lowest to highest:

* ``functions``: column expressions.
* ``sources``: reading exports and writing results.
* ``operators``: DataFrame transformations such as linking, joining, splitting and scaling.
* ``models``: non-private, differentially private and stored random forests.
* ``book``: the loan book with its link table, wide rows and model inputs.
* ``plans``: batch jobs that compose these layers.
* ``streaming``: streaming jobs that update results as data arrives.
"""

__version__ = "0.1.0"
