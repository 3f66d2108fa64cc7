"""Operators that turn raw pages, documents, vectors and chats into training data."""
