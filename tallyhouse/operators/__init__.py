"""DataFrame transformations.

The top-level modules are general building blocks that avoid data skew from hot keys. The
subpackages contain the business logic for each domain.
"""
