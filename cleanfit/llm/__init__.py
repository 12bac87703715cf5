"""Operators for building text training data: duplicates, language, licences,
leaked test passages, tokens, archives, chat turns, language models and search."""
