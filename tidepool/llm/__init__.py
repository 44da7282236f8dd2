"""Building training data for language models from a corpus of documents.

Language identification, near-duplicate and repeated-passage removal, secret
scanning, source mixing, sequence packing, language-model scoring, URL list
filtering, vector search, toxicity scores, dataset manifests and periodic runs. Operators take and return DataFrames; the
functions in ``queries`` apply them to a folder of stored tables.
"""
