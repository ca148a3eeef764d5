"""Models trained on Spark: sentiment, entity tags, sarcasm and word vectors."""
