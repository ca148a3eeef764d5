"""Collocations, review analysis and training corpora on Apache Spark."""
