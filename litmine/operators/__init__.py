"""Corpus operators: vocabulary, numbering, topic models, classification, sketches, versions."""
