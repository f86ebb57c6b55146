"""Preparation of text corpora for training: filtering, deduplication,
decontamination, mixing, licence and personal-data scans, chat formatting."""
