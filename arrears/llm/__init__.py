"""Operators for building training corpora: sharding, search, deduplication, filtering, mixing, tokens and chats."""
