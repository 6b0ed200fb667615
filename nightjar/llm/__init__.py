"""Preparation of text corpora for language-model training: cleaning, scoring,
de-duplication, decontamination, packing and search, each as a Spark job."""
