"""litmine: topic modelling and classification of large text corpora on Spark.

Articles stored as text lines (or text files), labelled records and stop-word
lists go in as DataFrames; cleaned documents, vocabularies, count vectors,
topic models, classifier predictions and reports come out as DataFrames.
"""

__all__ = ["session"]
