"""Random forest models: standard, differentially private, and loaded from a table of trees.

A fitted model's ``transform`` adds a ``score`` from 0 to 1 and a 0/1 ``prediction``.
"""
