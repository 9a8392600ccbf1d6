"""Operators for preparing text corpora: search, tokens, near copies, filters, personal data, chats."""
