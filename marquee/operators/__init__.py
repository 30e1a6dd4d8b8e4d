"""Lazy DataFrame -> DataFrame building blocks: validation, reviews and their
counts, catalogue and genre matching, reports, users, recommendations,
activity statistics, labelled reviews and the request log."""
