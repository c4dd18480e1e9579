"""Operators that prepare text corpora, embeddings and chats for training language models."""
