"""Training-data operators: language, toxicity, near copies, mixing, archives, tokens, vectors.

Each module is one operator over DataFrames; ``queries`` applies them to the
tables of a folder. Nothing else in the package imports this subpackage.
"""

from headwise.runtime import ship_code

ship_code()
