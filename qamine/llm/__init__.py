"""Preparing text corpora for language-model training: cleaning, matching, mixing and scoring documents."""
