"""Preparing text for language-model training: extraction, filtering, deduplication,
decontamination, mixing, tokenised output, chat formatting, search and scoring.

Each module holds one operator over DataFrames and one job over a folder of tables."""
